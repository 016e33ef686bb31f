"""Bitmap-backed id sets for filtering log rows by id without shuffling their text.

Ids are dense and stored roughly in order, so packing 64 of them into one word shrinks a table's ids about 64-fold
on the map side. The difference of two such sets, such as the ids waiting to be parsed, is usually small enough
to broadcast. Sparse ids give the same results but compress less well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.evaluation import Materialized, materialize
from logkiln.operators.running import id_block, with_running_aggregates

_WORD_INDEX_SQL = "shiftright(id, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(id & 63))"


class IdSet:
    """The distinct `id` values of `rows`, optionally excluding those in `without` and intersected with `within`.

    The set is computed eagerly on construction.
    """

    def __init__(
        self,
        rows: DataFrame,
        without: DataFrame | None = None,
        within: DataFrame | None = None,
    ) -> None:
        allowed_sql = "-1L AS allowed" if within is None else "0L AS allowed"
        masks = rows.selectExpr(
            f"{_WORD_INDEX_SQL} AS _word",
            f"{_BIT_MASK_SQL} AS present",
            "0L AS excluded",
            allowed_sql,
        )
        if without is not None:
            masks = masks.union(
                without.selectExpr(_WORD_INDEX_SQL, "0L", _BIT_MASK_SQL, "0L")
            )
        if within is not None:
            masks = masks.union(
                within.selectExpr(_WORD_INDEX_SQL, "0L", "0L", _BIT_MASK_SQL)
            )
        bits = F.expr("bit_or(present) & ~bit_or(excluded) & bit_or(allowed) AS _bits")
        words = masks.groupBy("_word").agg(bits).filter("_bits != 0")
        self._words = materialize(
            words,
            ids="sum(bit_count(_bits))",
            first_word="min(_word)",
            last_word="max(_word)",
        )

    def __len__(self) -> int:
        return self._words.metrics["ids"] or 0

    @property
    def is_small(self) -> bool:
        """Whether the set is small enough to broadcast, so that rows are filtered without a shuffle."""
        return self._words.is_small

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set. The set's id range is pushed down to the scan for file skipping."""
        return (
            self.flag(self._in_range(rows), "_member").filter("_member").drop("_member")
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Pre-filter `rows` for a join on `id`, dropping as many non-members as possible without a shuffle."""
        return self.keep(rows) if self.is_small else self._in_range(rows)

    def _in_range(self, rows: DataFrame) -> DataFrame:
        if not self:
            return rows.filter("false")
        metrics = self._words.metrics
        return rows.filter(
            f"id >= {metrics['first_word'] * 64}L AND id <= {metrics['last_word'] * 64 + 63}L"
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return self.flag(rows, "_member").filter("NOT _member").drop("_member")

    def flag(self, rows: DataFrame, col_name: str) -> DataFrame:
        """Add a boolean column `col_name` indicating whether each row's id is in the set.

        A set too large to broadcast uses a shuffle join. Each bitmap word matches at most 64 distinct ids, and adaptive
        query execution splits partitions skewed by a heavily duplicated id.
        """
        joined = rows.withColumn("_word", F.expr(_WORD_INDEX_SQL)).join(
            self._words.join_side, "_word", "left"
        )
        return joined.withColumn(
            col_name, F.expr(f"coalesce(_bits & {_BIT_MASK_SQL}, 0) != 0")
        ).drop("_word", "_bits")


class IdDifference:
    """Identifies the `rows` whose id is missing from `other`, such as Bronze rows that have not been parsed yet.

    If the missing ids are too many to broadcast even as bitmaps, as after a bulk load, rows above the maximum id of
    `other` are selected with a range filter, and only the gaps below it are looked up.
    """

    def __init__(self, rows: DataFrame, other: DataFrame) -> None:
        self._rows = rows
        self._listed = IdSet(rows, without=other)
        self._is_beyond = "false"
        self.missing_ids = len(self._listed)
        if not self._listed.is_small:
            max_id = other.agg(F.max("id")).first()[0]
            self._is_beyond = "true" if max_id is None else f"id > {max_id}L"
            self._listed = IdSet(rows.filter(f"NOT {self._is_beyond}"), without=other)

    def missing(self) -> DataFrame:
        """Return the rows whose id is not in `other`."""
        return self._listed.keep(self._rows).union(self._rows.filter(self._is_beyond))

    def shared(self) -> DataFrame:
        """Return the rows whose id is also in `other`."""
        return self._listed.drop(self._rows.filter(f"NOT {self._is_beyond}"))


def join_by_id(rows: DataFrame, lookup: Materialized) -> DataFrame:
    """Inner join wide `rows` to a smaller `lookup` on `id`, shuffling as few unmatched rows as possible."""
    candidates = rows if lookup.is_small else IdSet(lookup.frame).narrow(rows)
    return candidates.join(lookup.join_side, "id")


def find_id_gaps(rows: DataFrame) -> DataFrame:
    """Return disjoint ranges (`first_id`, `last_id`) covering the ids missing between the min and max id of `rows`."""
    words = rows.groupBy(F.expr(f"{_WORD_INDEX_SQL} AS word")).agg(
        F.expr("min(id) AS lowest"),
        F.expr("max(id) AS highest"),
        F.expr(f"bit_or({_BIT_MASK_SQL}) AS bits"),
    )
    with_previous = with_running_aggregates(
        words, [], [id_block("word")], ["word"], previous=("max", "highest")
    )
    words_after_gap = with_previous.filter("previous + 1 < lowest")
    gaps_between_words = words_after_gap.selectExpr(
        "previous + 1 AS first_id", "lowest - 1 AS last_id"
    )
    words_with_gaps = words.filter("bit_count(bits) <= highest - lowest")
    candidate_ids = words_with_gaps.selectExpr(
        "bits", "explode(sequence(lowest, highest)) AS id"
    )
    return gaps_between_words.union(
        candidate_ids.filter(f"bits & {_BIT_MASK_SQL} = 0").select("id", "id")
    )
