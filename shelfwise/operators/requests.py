"""Parse recommendation request arguments and process requests in batches.

The positional arguments are ISBN, minimum similarity, minimum pair count and age range. Missing or
null arguments take their defaults, and extra arguments are ignored.
"""

import re
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfwise.errors import BadRequestError
from shelfwise.functions.numbers import INTEGER_PATTERN, matches
from shelfwise.functions.ratings import AGE_RANGES, ALL_AGES
from shelfwise.operators import parcels
from shelfwise.operators.joins import (
    KEY_SLOTS,
    TILE_ROWS,
    lookup,
    bloom_filter,
    tiled_join,
)
from shelfwise.operators.pairs import (
    ACTIVE_READER_THRESHOLD,
    COSINE_SUMS,
    MOMENTS,
    PAIR_SUMS,
    find_active_readers,
    entries_by_reader,
    materialize_entries,
    scale_entries,
)
from shelfwise.operators.ranking import with_row_number, top_n_per_group
from shelfwise.operators.ratings import (
    DEFAULT_ISBN,
    DEFAULTS,
    Settings,
    filter_positive_ratings,
    with_cohort_weights,
)
from shelfwise.operators.recommend import best_first
from shelfwise.operators.similarity import cosine_similarity
from shelfwise.sources.storage import materialize_and_clean_up, materialize

# Maximum number of readers deferred per seed book; each costs one lookup per candidate.
MAX_DEFERRED_READERS = 8

_QUERY_KEYS = ["seed_isbn", "age_range"]
_THRESHOLD_COLUMNS = ["min_similarity", "min_pairs"]
_MEETS_THRESHOLDS = "similarity >= min_similarity AND pairs_num >= min_pairs"

# Requests that match on these columns count as one call and share the same result.
CALL_KEYS = [*_QUERY_KEYS, *_THRESHOLD_COLUMNS]


class _ArgumentSpec(NamedTuple):
    name: str
    kind: str
    pattern: str
    convert: type


_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_NUMERIC_ARGUMENTS = (
    _ArgumentSpec("min_similarity", "a number", _NUMBER_PATTERN, float),
    _ArgumentSpec("min_pairs", "an integer", INTEGER_PATTERN, int),
    _ArgumentSpec("age_range", "an integer", INTEGER_PATTERN, int),
)


def parse_arguments(
    args: Sequence[object | None], defaults: Settings = DEFAULTS
) -> tuple[str, Settings]:
    """Parse a single request's arguments into an ISBN and settings."""
    isbn, *numeric_args = args or [None]
    overrides = {}
    for spec, value in zip(_NUMERIC_ARGUMENTS, numeric_args):
        if value is None:
            continue
        if not re.fullmatch(spec.pattern, str(value)):
            raise BadRequestError(f"{spec.name} is not {spec.kind}: {value!r}")
        overrides[spec.name] = spec.convert(value)
    return DEFAULT_ISBN if isbn is None else str(isbn), replace(defaults, **overrides)


def parse_requests(requests: DataFrame, defaults: Settings = DEFAULTS) -> DataFrame:
    """Parse ``args`` into named columns. ``reason`` is null unless the request is rejected."""
    numeric_columns, errors = {}, []
    for position, spec in enumerate(_NUMERIC_ARGUMENTS, start=1):
        text = coalesce(get("args", position), lit(str(getattr(defaults, spec.name))))
        # Adding zero normalizes -0 to 0, so equal thresholds have the same hash.
        number = text.try_cast("double") + 0.0
        numeric_columns[spec.name] = when(matches(text, spec.pattern), number)
        errors.append(when(isnull(spec.name), f"{spec.name} is not {spec.kind}"))
    seed_isbn = coalesce(get("args", 0), lit(DEFAULT_ISBN))
    parsed = requests.withColumns({"seed_isbn": seed_isbn, **numeric_columns})
    return parsed.withColumn("reason", nullif(concat_ws("; ", *errors), lit("")))


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their rejection reason."""
    return (
        parse_requests(requests)
        .filter("reason IS NOT NULL")
        .select("request_id", "args", "reason")
    )


def normalize_age_range(age_range: Column | str) -> Column:
    """Cast the age range to an integer, mapping null or unknown values to ``ALL_AGES``."""
    number = coalesce(age_range, lit(ALL_AGES))
    return when(number.isin(*AGE_RANGES), number.try_cast("int")).otherwise(ALL_AGES)


def process_requests(
    requests: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    defaults: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ranked neighbours for every valid request.

    Requests for the same book and age range are grouped into one *query*, which is scored once
    using the lowest thresholds among those requests.
    """
    calls = parse_requests(requests, defaults).filter("reason IS NULL")
    calls = calls.withColumn("age_range", normalize_age_range("age_range"))
    calls = materialize(calls.select("request_id", *CALL_KEYS), "calls")
    queries = materialize(_group_into_queries(calls), "questions")
    entries = materialize_entries(
        entries_by_reader(filter_positive_ratings(ratings, defaults), ratings)
    )
    active_readers = materialize_and_clean_up(find_active_readers(entries), "readers")
    seeds = _get_seed_entries(queries, entries, active_readers, users)
    scored = (
        cosine_similarity(_compute_seed_pair_sums(seeds, entries, active_readers))
        .filter(_MEETS_THRESHOLDS)
        .drop(*_THRESHOLD_COLUMNS)
    )
    results = expand_to_requests(calls, rank_per_call(calls, scored))
    return results.select(
        "request_id", "isbn", "seed_isbn", "place", "similarity", "pairs_num"
    )


def _get_seed_entries(
    queries: DataFrame, entries: DataFrame, active_readers: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each query's seed entries, weighted by age range, with thresholds and ``activity``."""
    prefiltered = bloom_filter(
        entries.withColumnRenamed("isbn", "seed_isbn"), queries, ["seed_isbn"]
    )

    def join_readers(
        df: DataFrame, cohorts: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        readers = materialize_and_clean_up(
            cohorts.join(active_readers, keys, "full"), "readers"
        )
        return parcels.lookup_join(df, readers, keys, how)

    seeds = with_cohort_weights(prefiltered, users, join_readers)
    seeds = scale_entries(seeds, col("n_matches") * col("n_matches")).drop("n_matches")
    return materialize_and_clean_up(
        parcels.lookup_join(
            materialize_and_clean_up(seeds, "seeds"), queries, _QUERY_KEYS
        ),
        "seeds",
    )


def filter_requested(scored: DataFrame, calls: DataFrame) -> DataFrame:
    """Keep scored books that meet the lowest thresholds requested for their seed and age range."""
    requested = lookup(
        _prefilter_requested(scored, calls), _group_into_queries(calls), _QUERY_KEYS
    )
    return requested.filter(_MEETS_THRESHOLDS).drop(*_THRESHOLD_COLUMNS)


def _prefilter_requested(scored: DataFrame, calls: DataFrame) -> DataFrame:
    """Drop most unrequested rows before any shuffle, using the lowest thresholds per hash slot."""
    slot = pmod(xxhash64("seed_isbn"), lit(KEY_SLOTS))
    min_thresholds = calls.groupBy(slot.alias("slot")).agg(
        *(F.min(name).alias(name) for name in _THRESHOLD_COLUMNS)
    )
    joined = scored.join(broadcast(min_thresholds), slot == col("slot"))
    return joined.filter(_MEETS_THRESHOLDS).select(*scored.columns)


def rank_per_call(calls: DataFrame, scored: DataFrame) -> DataFrame:
    """Rank the scored books that meet each distinct call's thresholds, adding ``place``."""
    joined = tiled_join(
        calls.select(*CALL_KEYS).distinct(), materialize(scored, "scored"), _QUERY_KEYS
    )
    return with_row_number(
        joined.filter(_MEETS_THRESHOLDS), best_first(), within=CALL_KEYS
    )


def expand_to_requests(calls: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join the result of :func:`rank_per_call` back to every matching ``request_id``."""
    return tiled_join(calls.select("request_id", *CALL_KEYS), ranked, CALL_KEYS)


def _group_into_queries(calls: DataFrame) -> DataFrame:
    return calls.groupBy(*_QUERY_KEYS).agg(
        *(F.min(name).alias(name) for name in _THRESHOLD_COLUMNS)
    )


def _compute_seed_pair_sums(
    seeds: DataFrame, entries: DataFrame, active_readers: DataFrame
) -> DataFrame:
    """Compute exact pair sums between each seed book and candidates that may reach ``min_pairs``.

    Each query defers its most active readers, whose books would otherwise be scanned once for
    every query they appear in. Their combined count must stay below ``min_pairs``, so they cannot
    qualify a book on their own unless they rated it repeatedly; those entries are paired up front.
    Their single ratings are looked up afterwards, only for books close enough to the threshold.
    """
    deferred = materialize_and_clean_up(_select_deferred_entries(seeds), "held")
    join_keys = [*_QUERY_KEYS, "user_id"]
    flagged_seeds = parcels.lookup_join(
        seeds, deferred.select(*join_keys, lit(True).alias("held")), join_keys, "left"
    )
    flagged_seeds = materialize_and_clean_up(
        flagged_seeds.fillna({"held": False}), "seeds"
    )
    deferral_flags = when(col("n") > 1, lit([False, True])).otherwise(lit([False]))
    partners = _pack_moments(
        entries.withColumn("held", explode(deferral_flags)), "partner"
    )

    pairs = _join_seeds_to_partners(
        _pack_moments(flagged_seeds.drop("activity"), "seed"), partners, active_readers
    )
    estimated_partners = coalesce(
        when(~col("held"), col("activity")), lit(ACTIVE_READER_THRESHOLD)
    )
    estimated_pairs = flagged_seeds.agg(F.sum(estimated_partners)).first()[0] or 0
    sums = parcels.add_up(
        _compute_pair_products(pairs.filter("isbn != seed_isbn")),
        COSINE_SUMS,
        estimated_pairs,
    )
    can_reach_min_pairs = col("pairs_num") >= col("min_pairs") - _deferral_budget()
    candidates = materialize_and_clean_up(
        sums.filter(can_reach_min_pairs), "candidates"
    )

    deferred_readers = _pack_moments(deferred, "seed").select(*join_keys, "seed")
    probes = parcels.collect(
        candidates.select(*CALL_KEYS, "isbn"), deferred_readers, _QUERY_KEYS, "readers"
    )
    probes = materialize_and_clean_up(
        probes.select(*CALL_KEYS, "isbn", inline("readers")), "probes"
    )
    deferred_pairs = parcels.lookup_join(
        probes, _pack_moments(entries.filter("n = 1"), "partner"), ["user_id", "isbn"]
    )
    partial_sums = candidates.unionByName(_compute_pair_products(deferred_pairs))
    return parcels.add_up(
        partial_sums, COSINE_SUMS, candidates.count() + probes.count()
    )


def _join_seeds_to_partners(
    seeds: DataFrame, partners: DataFrame, active_readers: DataFrame
) -> DataFrame:
    """Join seeds to the same reader's partner entries, using a tiled join for skewed readers."""
    join_keys = ["user_id", "held"]
    slot = pmod(xxhash64("user_id"), lit(KEY_SLOTS))
    skewed_slots = (
        active_readers.filter(col("activity") > TILE_ROWS)
        .select(slot.alias("slot"))
        .distinct()
    )

    def filter_by_skew(how: str) -> list[DataFrame]:
        is_skewed = slot == col("slot")
        return [
            side.join(broadcast(skewed_slots), is_skewed, how)
            for side in (seeds, partners)
        ]

    return parcels.join(*filter_by_skew("left_anti"), join_keys).unionByName(
        tiled_join(*filter_by_skew("left_semi"), join_keys)
    )


def _compute_pair_products(pairs: DataFrame) -> DataFrame:
    """Compute the contribution of each ``seed`` and ``partner`` pair to its books' cosine sums."""
    terms = {
        name: expr(f"seed.{x} * partner.{y}") for name, (x, y) in PAIR_SUMS.items()
    }
    return pairs.select(
        *CALL_KEYS, "isbn", *(terms[name].alias(name) for name in COSINE_SUMS)
    )


def _deferral_budget() -> Column:
    """Return the maximum number of rating pairs a query may defer per candidate book."""
    return least(col("min_pairs") * 0.75, lit(MAX_DEFERRED_READERS))


def _select_deferred_entries(seeds: DataFrame) -> DataFrame:
    """Select the entries of each query's most active readers, up to its deferral budget."""
    order = [desc("activity"), "user_id"]
    eligible = seeds.filter(isnotnull("activity") & (col("n") <= _deferral_budget()))
    return (
        top_n_per_group(eligible, _QUERY_KEYS, order, MAX_DEFERRED_READERS)
        .withColumn(
            "spent", F.sum("n").over(Window.partitionBy(*_QUERY_KEYS).orderBy(*order))
        )
        .filter(col("spent") <= _deferral_budget())
        .select(*seeds.columns)
    )


def _pack_moments(entries: DataFrame, name: str) -> DataFrame:
    return entries.withColumn(name, struct(*MOMENTS)).drop(*MOMENTS)
