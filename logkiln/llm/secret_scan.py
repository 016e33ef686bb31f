"""Secret scanning that distinguishes copied examples from private credentials, using only DataFrame operations.

A regex cannot distinguish a real key from a documentation example, but corpus frequency can: examples appear under
many owners and real credentials under one. Candidates are counted by SHA-256, so no secret is ever shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.llm.corpus import sanitise_text
from logkiln.operators.evaluation import materialize
from logkiln.operators.skew import join_lookup


@dataclass(frozen=True)
class SecretKind:
    """A detection rule that extracts capture `group` from each leftmost, non-overlapping match of `pattern`.

    The group must end the match, and the match must not be empty. Values shorter than `min_chars` are ignored.
    A `suggestive` rule only detects random-looking strings, so its examples and placeholders are not reported.
    Candidates from all other rules are always reported, with their verdict.
    If `spans_match` is set, the reported span covers the full match, but the verdict still depends only on the group.
    """

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    suggestive: bool = False
    spans_match: bool = False


_ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]+)"""
)

# Assignments to credential-like names, cloud access key ids and long hex strings.
BASE_KINDS = (
    SecretKind("assign", _ASSIGNMENT, 2, 6, spans_match=True),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", r"[0-9a-f]{24,}"),
)
# Adds tokens with a documented vendor prefix, passwords in URLs, and long mixed-case strings containing digits.
SECRET_KINDS = (
    *BASE_KINDS,
    SecretKind(
        "vendor", r"(?<!\w)(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}"
    ),
    SecretKind("url", r"://[\w.%+-]++:([\w.%+!$*~=-]++)(?=@)", 1, 6),
    SecretKind(
        "random",
        r"(?<!\w)(?=\w{32})(?=\w*?\d\w*?\d)(?=\w*?[a-z][A-Z])\p{Alnum}++(?!\w)",
        suggestive=True,
    ),
)

# Common placeholder values for credentials.
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|password|your|123456|(.)\1{5}"
_MIN_DISTINCT_CHARS = 6


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    min_example_owners: int = 3,
    min_example_repos: int = 10,
) -> DataFrame:
    """Return `doc_id` and `secrets` for each row, with secrets sorted by start offset and then by order in `kinds`.

    Each secret has a `kind`, `start` and exclusive `end` offsets in code points, counts of the distinct `repositories`
    and `owners` containing its value (from the columns named by `repository` and `owner`), and a `verdict`:

    - `example`: at least `min_example_owners` owners, or multiple owners and at least `min_example_repos` repositories;
    - `placeholder`: otherwise, it matches a placeholder pattern, or has few distinct characters or only letters;
    - `live`: otherwise, it has a single owner, in any number of repositories;
    - `shared`: it has multiple owners but is below the example thresholds.

    Null texts have no secrets. All null owners count as one, as do an owner's null repositories. Duplicate rows
    get identical results and do not inflate the counts. Null ids are preserved, and other columns are ignored.
    """
    texts = docs.select(
        "doc_id",
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        sanitise_text().alias("text"),
    )
    matches = F.concat(
        *[_extract_matches(kind_index, kind) for kind_index, kind in enumerate(kinds)]
    )
    scanned = texts.withColumns(
        {"matches": matches, "row": F.monotonically_increasing_id()}
    ).drop("text")
    rows = materialize(scanned).frame

    exploded = rows.select("row", "repository", "owner", F.inline("matches"))
    end = F.sum("advance").over(Window.partitionBy("row", "kind").orderBy("place"))
    candidates = materialize(
        exploded.withColumn("end", end).filter("digest IS NOT NULL")
    ).frame
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    counts = per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    verdict = F.expr(
        f"""CASE
        WHEN owners >= {min_example_owners} OR (owners > 1 AND repositories >= {min_example_repos}) THEN 'example'
        WHEN NOT looks_live THEN 'placeholder' WHEN owners = 1 THEN 'live' ELSE 'shared' END"""
    )
    classified = join_lookup(
        candidates, materialize(counts), ["digest"], ["row", "place"]
    ).withColumn("verdict", verdict)
    kind_name = F.lit([kind.name for kind in kinds])[F.col("kind")]
    start = (F.col("end") - F.col("chars")).alias("start")
    secret = F.struct(
        kind_name.alias("kind"), start, "end", "repositories", "owners", "verdict"
    ).alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct(start, "kind", secret)))[
        "secret"
    ]
    reported = classified.filter("verdict IN ('live', 'shared') OR NOT suggestive")
    findings = reported.groupBy("row").agg(sorted_secrets.alias("secrets"))
    return rows.join(findings, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _extract_matches(kind_index: int, kind: SecretKind) -> Column:
    """Extract the matches of one secret kind from `text`.

    Each match ends `advance` characters after the previous one. Values shorter than `min_chars` get a null digest.
    """

    def build_candidate(match: Column, index: Column) -> Column:
        value = match["value"]
        return F.struct(
            F.lit(kind_index).alias("kind"),
            F.lit(kind.suggestive).alias("suggestive"),
            index.alias("place"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"] if kind.spans_match else value).alias("chars"),
            F.when(
                F.length(value) >= kind.min_chars, F.unhex(F.sha2(value, 256))
            ).alias("digest"),
            _is_likely_secret(value).alias("looks_live"),
        )

    def parse_matches(full_matches: Column) -> Column:
        values = (
            F.regexp_extract_all("text", F.lit(kind.pattern), kind.group)
            if kind.group
            else full_matches
        )
        gaps = F.slice(F.split("text", kind.pattern), 1, F.size(full_matches))
        matches = F.arrays_zip(gaps, full_matches, values).cast(
            "array<struct<gap string, whole string, value string>>"
        )
        return F.when(
            F.size(full_matches) > 0, F.transform(matches, build_candidate)
        ).otherwise(F.array())

    # Binding the matches to a lambda argument evaluates them once, so a text with no matches is scanned only once.
    return F.flatten(
        F.transform(
            F.array(F.regexp_extract_all("text", F.lit(kind.pattern), 0)), parse_matches
        )
    )


def _is_likely_secret(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
    )
    return (
        has_enough_distinct_chars
        & value.rlike(r"[^A-Za-z_.-]")
        & ~value.rlike(PLACEHOLDER)
    )
