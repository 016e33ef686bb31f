"""Log template mining based on token frequencies alone, with no rules for what a variable looks like.

Messages are grouped by token count and prefix. Within a group, a position is constant if a few frequent tokens cover
nearly all messages, and is otherwise a variable. For example, `Served parcel 7 to user=ann` becomes
`Served <*> <*> to user=<*>`, although neither `parcel` nor `ann` contains a digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import WILDCARD
from logkiln.operators.evaluation import with_column_evaluated_once, materialize
from logkiln.operators.silver import ROW_KEY
from logkiln.operators.skew import join_lookup

# Token delimiters. Each token includes its trailing delimiters.
SEPARATORS = ' =/"'

# A message's prefix extends through its first alphanumeric run. A prefix shared by too few messages with the same token
# count may itself be a variable, so it does not get its own group.
OPENING_PATTERN = r"(?U)\A\P{Alnum}*+\p{Alnum}*+"
MIN_GROUP_ROWS = 4

# Minimum share of a group for a token to be frequent at its position, and minimum share that frequent tokens must cover
# for the position to be constant.
COMMON_SHARE = 0.1
FIXED_COVERAGE = 0.8


def mine_statements(silver: DataFrame) -> DataFrame:
    """Add the mined `template`, its hash `template_id`, and the extracted `variables` to every row of `silver`."""
    token_pattern = f"[^{SEPARATORS}]++[{SEPARATORS}]*+|[{SEPARATORS}]++"
    tokenized_df = with_column_evaluated_once(
        silver,
        "_words",
        F.regexp_extract_all(F.expr("coalesce(message, '')"), F.lit(token_pattern), 0),
    )
    prefix = F.regexp_extract("message", OPENING_PATTERN, 0)
    with_prefix = tokenized_df.withColumn(
        "_opening", F.xxhash64(F.size("_words"), prefix)
    )
    frequent_prefixes = (
        with_prefix.groupBy("_opening").count().filter(f"count >= {MIN_GROUP_ROWS}")
    )
    prefix_lookup = frequent_prefixes.selectExpr("_opening", "true AS _known")
    with_group = join_lookup(
        with_prefix, materialize(prefix_lookup), ["_opening"], ROW_KEY, "left"
    ).withColumn("_group", F.expr("if(_known, _opening, size(_words))"))

    with_constants = join_lookup(
        with_group,
        materialize(_find_constant_tokens(with_group)),
        ["_group"],
        ROW_KEY,
        "left",
    )
    trimmed_token = f"trim(TRAILING '{SEPARATORS}' FROM word)"
    variables = f"transform(_words, (word, place) -> if(array_contains(get(_fixed, place), word), NULL, {trimmed_token}))"
    masked_token = f"'{WILDCARD}' || substr(word, length(value) + 1)"
    template_tokens = (
        f"zip_with(_words, _values, (word, value) -> coalesce({masked_token}, word))"
    )
    return with_column_evaluated_once(
        with_constants, "_values", F.expr(variables)
    ).selectExpr(
        *silver.columns,
        f"array_join({template_tokens}, '') AS template",
        "xxhash64(template) AS template_id",
        "array_compact(_values) AS variables",
    )


def _find_constant_tokens(df: DataFrame) -> DataFrame:
    """Return a `_fixed` array per `_group` with each position's constant tokens: at most ten, none for a variable."""
    tokens = df.selectExpr("_group", "posexplode(_words) AS (place, word)")
    token_counts = materialize(tokens.groupBy("_group", "place", "word").count()).frame
    position_totals = materialize(
        token_counts.groupBy("_group", "place").agg(F.expr("sum(count) AS size"))
    )
    is_frequent = f"count >= {COMMON_SHARE} * size AND count >= least(size, 2)"
    position_stats = (
        join_lookup(
            token_counts,
            position_totals,
            ["_group", "place"],
            ["_group", "place", "word"],
        )
        .groupBy(
            "_group", "place", "size", F.expr(f"if({is_frequent}, word, NULL) AS word")
        )
        .agg(F.expr("sum(count) AS count"))
        .groupBy("_group", "place", "size")
        .agg(
            F.expr("collect_list(word) AS common"),
            F.expr("sum(if(word IS NULL, 0, count)) AS covered"),
        )
    )
    constants_struct = f"struct(place, if(covered >= {FIXED_COVERAGE} * size, common, array()) AS words)"
    return position_stats.groupBy("_group").agg(
        F.expr(f"sort_array(collect_list({constants_struct})).words AS _fixed")
    )
