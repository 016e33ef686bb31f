"""Cluster unmatched records by layout, so that each layout can be given a parser.

Each record is reduced to a token pattern, its *shape*, such as `[t] a (a): w`: a timestamp becomes `t`, a number `9`, a
word `a`, and free text `w`. A shape's *signature* also removes variation that a single parser can handle, such as
whitespace and the number of key-value pairs. Shapes with the same signature share a layout, as does any shape that
would have that signature if its suffix were treated as free text. A shape that matches no other forms its own cluster,
so the number of clusters is determined by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import WHITESPACE_CLASS, strip_whitespace
from logkiln.operators.evaluation import materialize
from logkiln.operators.graphs import connected_components
from logkiln.operators.id_sets import join_by_id
from logkiln.operators.numbering import assign_ids
from logkiln.operators.ranking import top_k_per_group
from logkiln.operators.skew import join_lookup

NUM_EXAMPLES = 3

# Applied in order: timestamps, other tokens with a digit, words, whitespace, and free text up to any closing quote or
# brace.
_SHAPE_RULES = (
    (r"(?<![\p{L}\d])\d++(?! )(?:[-:./,T+ ]\d++)++Z?", "\0"),
    (r"(?<![\p{L}\d_-])[\p{L}_-]*+\d[\p{L}\d_-]*+", "9"),
    (r"\p{L}[\p{L}_-]*+", "a"),
    (f"{WHITESPACE_CLASS}++", " "),
    (r'(?s)(?<![=.:/])[a9](?: [a9](?:=[a9])?+){2}(?:.*[^"}])?', "w"),
)

# Applied in order: numbers as words, quoted strings, key-value pairs, repeated pairs, and whitespace around punctuation.
_SIGNATURE_RULES = (
    ("9", "a"),
    (r'"(?:[^"\\]++|\\.)*+"', "q"),
    (r"q: ?[atwq]", "m"),
    (r"a=[atwq]", "p"),
    (r"([mp])([^\p{L}]{1,3})\1(?:\2\1)*+", "$1$2$1"),
    (r"(?<!\p{L})[ \p{Cf}]++|[ \p{Cf}]++(?!\p{L})", ""),
)

# Matches a suffix that starts like free text but is too short or irregular for the shape rules to treat it as such.
_FREE_TEXT_PATTERN = r'(?s)(?<![=.:/])(?:[a9] [a9](?= |"|$)|a=[at9] (?=w))(?:.*[^"}])?'


class LayoutClusters:
    """Layout clusters of `records`, numbered from 1 by descending size. Clustering runs eagerly in the constructor."""

    def __init__(self, records: DataFrame) -> None:
        self._records = records
        self._shaped = materialize(
            records.select("id", record_shape("raw_text").alias("shape"))
        )
        shape_counts = self._shaped.frame.groupBy("shape").agg(
            F.expr("count(*) AS records"), F.expr("min(id) AS id")
        )
        shape_variants = {
            "signature": F.col("shape"),
            "as_prose": F.regexp_replace("shape", _FREE_TEXT_PATTERN, "w"),
        }
        signature_cols = {
            name: _apply_regex_rules(shape, _SIGNATURE_RULES)
            for name, shape in shape_variants.items()
        }
        shapes = materialize(shape_counts.withColumns(signature_cols)).frame

        signatures = materialize(shapes.selectExpr("signature AS b").distinct())
        edges = join_lookup(
            shapes.selectExpr("signature AS a", "as_prose AS b"),
            signatures,
            ["b"],
            ["a"],
        )
        components = materialize(
            connected_components(edges).withColumnRenamed("node", "signature")
        )
        shapes_with_root = join_lookup(
            shapes, components, ["signature"], ["id"], "left"
        )
        clustered = materialize(
            shapes_with_root.selectExpr(
                "shape", "records", "id", "coalesce(root, signature) AS root"
            )
        ).frame

        cluster_sizes = clustered.groupBy("root").agg(F.expr("-sum(records) AS rank"))
        layout_ids = materialize(
            assign_ids(cluster_sizes, ["rank", "root"]).selectExpr(
                "root", "id AS layout"
            )
        )
        self._shapes = materialize(
            join_lookup(clustered, layout_ids, ["root"], ["id"]).drop("root")
        )

    def assignments(self) -> DataFrame:
        """Return the `id` and `layout` of every record."""
        layouts = self._shapes.narrowed(lambda shapes: shapes.select("shape", "layout"))
        return join_lookup(self._shaped.frame, layouts, ["shape"], ["id"]).select(
            "id", "layout"
        )

    def examples(self, per_layout: int = NUM_EXAMPLES) -> DataFrame:
        """Return each layout's record count and `share`, with one `example` for each of its most frequent shapes."""
        top_shapes = top_k_per_group(
            self._shapes.frame,
            "layout",
            "shape",
            "records DESC, shape",
            per_layout,
            "records",
        )
        return join_by_id(
            self._records.select("id", "raw_text"), materialize(top_shapes)
        ).selectExpr(
            "layout",
            "total AS records",
            f"total / {self._shaped.rows or 1} AS share",
            "place",
            "shape",
            "id AS example_id",
            "raw_text AS example",
        )


def record_shape(text_col: str) -> Column:
    """Return the shape of the record in `text_col`."""
    return F.translate(
        _apply_regex_rules(F.expr(strip_whitespace(text_col)), _SHAPE_RULES), "\0", "t"
    )


def _apply_regex_rules(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text
