"""Reports on log content: volume by service and level, attributes, durations and the most frequent messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.logs import DURATION_PATTERN
from logkiln.functions.text import strip_whitespace
from logkiln.operators.evaluation import with_column_evaluated_once, materialize
from logkiln.operators.numbering import with_ordinal
from logkiln.operators.skew import join_lookup

# Matches a space-delimited name=value token.
ATTRIBUTE_PATTERN = "(?<![^ ])[a-z_]++=[^ ]+"

ALIAS_FREQUENCY_RATIO = 10
DURATION_PERCENTILES = (50, 95, 99)
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.001

_BUCKETS_PER_HEAVY_HITTER = 64


def service_level_counts(silver: DataFrame) -> DataFrame:
    """Compute row counts and their `share` over a cube of service and level. `scope` identifies the grouping set."""
    counts = silver.groupBy("service", "level").agg(F.expr("count(*) AS row_count"))
    cube = counts.cube("service", "level").agg(
        F.expr(
            "array('service_level', 'service', 'level', 'all')[grouping_id()] AS scope"
        ),
        F.expr("sum(row_count) AS row_count"),
    )
    share = F.col("row_count") / counts.agg(F.sum("row_count")).scalar()
    return cube.select("scope", "service", "level", "row_count", share.alias("share"))


def service_aliases(
    silver: DataFrame, rarity: int = ALIAS_FREQUENCY_RATIO
) -> DataFrame:
    """Find service names that are probable typos of a `likely_service` with at least `rarity` times as many rows.

    Two names match if deleting at most one character from each makes them equal, ignoring case and surrounding
    whitespace. This covers a substitution, deletion, insertion or transposition. Names are joined on these deletion
    variants, which avoids pairwise comparison.
    """
    counts = (
        silver.filter("service IS NOT NULL")
        .groupBy("service")
        .agg(F.expr("count(*) AS row_count"))
    )
    # A name has one variant per character, so variant rows carry its rank instead of the full name.
    ranked = materialize(
        with_ordinal(
            counts.withColumn("fewer", -F.col("row_count")), ["fewer", "service"]
        )
    ).frame
    variants = materialize(_hash_deletion_variants(ranked)).frame
    rank_bounds = variants.groupBy("form").agg(
        F.expr("min(ordinal) AS busiest"), F.expr("max(ordinal) AS rarest")
    )
    matches = join_lookup(
        variants,
        materialize(rank_bounds.filter("busiest < rarest")),
        ["form"],
        ["ordinal"],
    )
    best_matches = (
        matches.filter("busiest < ordinal")
        .groupBy("ordinal")
        .agg(F.expr("min(busiest) AS busiest"))
    )
    canonical = ranked.selectExpr(
        "ordinal AS busiest",
        "service AS likely_service",
        "row_count AS likely_row_count",
    )
    candidates = best_matches.join(ranked, "ordinal").join(canonical, "busiest")
    typos = candidates.filter(f"likely_row_count >= {rarity:d} * row_count")
    return typos.select("service", "row_count", "likely_service", "likely_row_count")


def _hash_deletion_variants(services: DataFrame) -> DataFrame:
    """Return `ordinal` and a 128-bit hash, `form`, for each service name and each of its single-character deletions.

    A name's hash is the XOR of the hashes of its (position, character) pairs. A deletion shifts later characters left
    by one, so two running XORs give all variants in linear time. A trailing null sentinel represents the full name.
    """
    chars_expr = f"concat(array_remove(split(lower({strip_whitespace('service')}), ''), ''), array(NULL))"
    exploded = services.selectExpr(
        "ordinal", f"posexplode({chars_expr}) AS (place, letter)"
    )
    window_prefix = (
        "PARTITION BY ordinal ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )

    def hash_variant(seed: int) -> str:
        def running_xor(shift: int, frame_end: str) -> str:
            char_hash = (
                f"if(letter IS NULL, 0, xxhash64({seed}, place - {shift}, letter))"
            )
            return (
                f"coalesce(bit_xor({char_hash}) OVER ({window_prefix} {frame_end}), 0)"
            )

        return f"{running_xor(0, '1 PRECEDING')} ^ {running_xor(1, 'UNBOUNDED FOLLOWING')} ^ {running_xor(1, 'CURRENT ROW')}"

    return exploded.selectExpr(
        "ordinal",
        f"struct({hash_variant(0)} AS low, {hash_variant(1)} AS high) AS form",
    )


def extract_attributes(silver: DataFrame) -> DataFrame:
    """Return one row per `name=value` token in each message, with columns `id`, `service`, `name` and `value`."""
    tokens = silver.select(
        "id",
        "service",
        F.explode(F.regexp_extract_all("message", F.lit(ATTRIBUTE_PATTERN), 0)),
    )
    return tokens.selectExpr(
        "id",
        "service",
        "substring_index(col, '=', 1) AS name",
        "substr(col, length(name) + 2) AS value",
    )


def profile_attributes(attributes: DataFrame) -> DataFrame:
    """Return the occurrence count, distinct value count and most frequent value per service and attribute."""
    value_counts = attributes.groupBy("service", "name", "value").count()
    return value_counts.groupBy("service", F.expr("name AS attribute")).agg(
        F.expr("sum(count) AS occurrences"),
        F.expr("count(*) AS distinct_values"),
        F.expr("min(struct(-count, value)).value AS top_value"),
        F.expr("max(count) AS top_count"),
    )


def duration_quantiles(
    silver: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the count, maximum and approximate percentiles of logged durations (`in 12ms`) per service.

    Each percentile is an observed duration with a relative rank error of at most 1 / `accuracy`.
    """
    extracted = with_column_evaluated_once(
        silver, "digits", F.regexp_extract("message", DURATION_PATTERN, 1)
    )
    quantiles = ", ".join(str(percent / 100) for percent in DURATION_PERCENTILES)
    summaries = (
        extracted.filter("digits != ''")
        .selectExpr("service", "bigint(digits) AS ms")
        .groupBy("service")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("max(ms) AS max_ms"),
            F.expr(
                f"percentile_approx(ms, array({quantiles}), {accuracy:d}) AS estimates"
            ),
        )
    )
    percentile_exprs = [
        f"estimates[{index}] AS p{percent}_ms"
        for index, percent in enumerate(DURATION_PERCENTILES)
    ]
    return summaries.selectExpr("service", "samples", "max_ms", *percentile_exprs)


def frequent_messages(
    silver: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return messages that make up more than `share` of all non-null messages, with `estimated_rows` and `total_rows`.

    Counting every distinct message would shuffle most of Silver. A first pass counts rows per hash bucket instead.
    A heavy hitter must fall in one of the at most 1 / `share` frequent buckets. The second pass counts only the
    messages in those buckets, so `estimated_rows` is exact.
    """
    num_buckets = round(_BUCKETS_PER_HEAVY_HITTER / share)
    bucket_expr = f"pmod(xxhash64(message), {num_buckets}) AS bucket"
    messages = silver.filter("message IS NOT NULL").selectExpr("message", bucket_expr)
    sketch = materialize(
        messages.groupBy("bucket").count(), total="coalesce(sum(count), 0)"
    )
    total = sketch.metrics["total"]
    is_frequent = F.col("count") > share * total
    hot_buckets = sketch.narrowed(
        lambda counts: counts.filter(is_frequent).select("bucket")
    )
    heavy_hitters = (
        messages.join(hot_buckets.join_side, "bucket", "left_semi")
        .groupBy("message")
        .count()
        .filter(is_frequent)
    )
    return heavy_hitters.selectExpr(
        "message", "count AS estimated_rows", f"{total}L AS total_rows"
    )
