"""Parsers that wrap plain Python functions as Arrow UDFs, which run on the executors over batches of records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.parsers.layouts import Layout
from logkiln.schemas import FIELDS, PARSED_FIELDS_SCHEMA

Fields = Mapping[str, str | None]


class BatchParser(Layout):
    """Wraps a function that takes a list of records and returns one result per record, in the same order.

    Each result must contain all four fields, as strings or None. They are stored unchanged, and other keys are dropped.
    An exception, a missing field or a wrong number of results fails the run. So does a result of None, except inside
    `FirstMatch` or as the first parser of a `Cascade`, where the record falls through to the next parser. Null records
    are never passed to the function and produce four null fields.
    """

    def __init__(
        self, name: str, parse_batch: Callable[[list[str]], Sequence[Fields | None]]
    ) -> None:
        self.name = name
        self._parse_batch = parse_batch

    def parse(self, df: DataFrame) -> DataFrame:
        fields = self._reading("raw_text", may_pass=False)
        metadata_cols = {
            "matched": F.isnotnull("raw_text"),
            "parsed_by": F.lit(self.name),
        }
        return df.withColumns({name: fields[name] for name in FIELDS} | metadata_cols)

    def attempt(self, df: DataFrame) -> DataFrame:
        return super().parse(df)

    def read(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self._reading(input_col, may_pass=True))

    def _reading(self, input_col: str, may_pass: bool) -> Column:
        name, parse_batch = self.name, self._parse_batch

        def parse_arrow_batch(texts: pa.Array) -> pa.Array:
            return _run_batch_parser(name, parse_batch, texts.to_pylist(), may_pass)

        return F.arrow_udf(parse_arrow_batch, PARSED_FIELDS_SCHEMA)(input_col)


class RecordParser(BatchParser):
    """Wraps a function that parses a single record. Results are handled as in `BatchParser`."""

    def __init__(self, name: str, parse_record: Callable[[str], Fields | None]) -> None:
        super().__init__(name, lambda texts: [parse_record(text) for text in texts])


def _run_batch_parser(
    name: str, parse_batch: Callable, texts: list[str | None], may_pass: bool
) -> pa.Array:
    non_null_texts = [text for text in texts if text is not None]
    expected_count = len(non_null_texts)
    results = list(parse_batch(non_null_texts)) if non_null_texts else []
    if len(results) != expected_count:
        raise ValueError(
            f"parser {name} returned {len(results)} results for {expected_count} records"
        )
    for result in results:
        if result is None and not may_pass:
            raise ValueError(f"parser {name} returned None instead of the four fields")
        if result is not None and (
            missing := [field for field in FIELDS if field not in result]
        ):
            raise ValueError(f"parser {name} left out {', '.join(missing)}")
    parsed_records = iter(
        result and {field: result[field] for field in FIELDS} for result in results
    )
    result_type = pa.struct([(field, pa.string()) for field in FIELDS])
    return pa.array(
        [None if text is None else next(parsed_records) for text in texts], result_type
    )
