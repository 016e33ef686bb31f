"""Per-file licence detection from inline notices or the nearest licence file, using only DataFrame operations.

Notices and licence files are matched to templates by cosine similarity of TF-IDF vectors over unigrams and bigrams.
Vectors are stored as (text, term, weight) rows, so the similarity is computed by joining on the term and summing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import digest, quoted
from logkiln.llm.corpus import sanitise_text
from logkiln.llm.license_templates import LICENSE_TEMPLATES
from logkiln.operators.evaluation import with_column_evaluated_once, materialize
from logkiln.operators.skew import join_lookup
from logkiln.schemas import create_small_df

UNRECOGNISED = "NOASSERTION"

# Common licence file names, and keywords that identify candidate licence notices.
LICENSE_FILE = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)
NOTICE_WORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "disclaim",
    "public domain",
    "creative commons",
)

# Lines or sentences with notice keywords are merged into one header if separated by at most this many others.
_HEADER_GAP = 3

# Split on sentence-ending punctuation, except in "v. 2.0". Also split on comment markers and tags for minified files.
_SENTENCE_END = r"""(?<=[.!?])(?<!\b[vV]\.)["')\]]*+(?:\s++|(?=\p{Lu}\p{Ll}))|/\*|\*/|(?<!:)//|[<>{}]"""

# A title is a short opening paragraph of a licence file that is not a copyright line.
_OPENING_PARAGRAPHS = 2
_TITLE = r"(?is)^(?=.{1,300}$)(?!.*(copyright|rights reserved))"
# Titles often differ only by version number, so only a close match takes precedence over the rest of the file.
_TITLE_SIMILARITY = 0.9


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, `repository`, `path` and `license` (detected in `text` or inherited) for each row of `files`.

    `origin` is `own` for a notice anywhere in the text, or `inherited` for the licence file at `license_path`, found in
    the file's folder or its nearest ancestor that has one. `similarity` is the cosine similarity to the template. If a
    file has multiple notices, or a folder has multiple licence files, the one matching the most template text is used;
    ties go to the licence whose name sorts last. However, a recognised title in a licence file takes precedence over
    any other licence terms it quotes or bundles. A licence file that matches no template is `NOASSERTION` and still
    overrides those in ancestor folders. If no licence is found, all four licence columns are null.

    Null or empty texts have no notices. Files with a null repository or path take no part in inheritance. Duplicate
    rows get identical results, null ids are preserved, and other columns are ignored.
    """
    rows = materialize(_with_notices(files)).frame
    exploded = rows.select("row", "titles", F.explode("notices").alias("text"))
    notices = exploded.selectExpr(
        "row", "text", "array_contains(titles, text) AS is_title"
    )
    notices = notices.withColumn("notice", digest("text"))
    matches = materialize(
        match_templates(notices.dropDuplicates(["notice"]), templates, min_similarity)
    )
    match = F.struct("evidence", "license", "similarity")
    is_title_match = F.col("is_title") & (F.col("similarity") >= _TITLE_SIMILARITY)
    best_match = F.max_by(match, F.struct(is_title_match, match)).alias("own")
    direct_matches = (
        join_lookup(notices.drop("text"), matches, ["notice"], ["row"])
        .groupBy("row")
        .agg(best_match)
    )
    unrecognised = f"struct(0D AS evidence, '{UNRECOGNISED}' AS license, double(NULL) AS similarity)"
    classified = rows.drop("notices", "titles").join(direct_matches, "row", "left")
    classified = classified.withColumn(
        "own", F.expr(f"coalesce(own, if(is_license_file, {unrecognised}, NULL))")
    )
    classified = materialize(classified).frame

    nearest_licenses = materialize(_nearest_license_files(classified))
    return join_lookup(
        classified, nearest_licenses, ["repository", "folder"], ["row"], "left"
    ).selectExpr(
        "doc_id",
        "repository",
        "path",
        "coalesce(own, above.own).license AS license",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' END AS origin",
        "if(own IS NULL, above.path, path) AS license_path",
        "coalesce(own, above.own).similarity AS similarity",
    )


def _with_notices(files: DataFrame) -> DataFrame:
    """Replace `text` with candidate `notices`: lines and sentences with notice keywords, and the headers they form.

    For licence files, also include the full text and opening paragraphs. Title-like paragraphs are listed in `titles`.
    """
    path_parts = r"filter(split(path, '/'), part -> part NOT IN ('', '.'))"
    parsed = files.select(
        "doc_id",
        "repository",
        F.col("path").cast("string"),
        sanitise_text().alias("text"),
    ).selectExpr(
        "*",
        f"slice({path_parts}, 1, greatest(size({path_parts}) - 1, 0)) AS folder",
        f"(try_element_at({path_parts}, -1) RLIKE {quoted(LICENSE_FILE)}) IS TRUE AS is_license_file",
        r"split(text, '\n') AS lines",
    )
    sentences = F.expr(
        f"flatten(transform(marks, mark -> split(lines[mark], {quoted(_SENTENCE_END)})))"
    )
    indexed = with_column_evaluated_once(
        parsed, "marks", _notice_indices("lines")
    ).withColumn("sentences", sentences)
    indexed = with_column_evaluated_once(
        indexed, "sentence_marks", _notice_indices("sentences")
    )
    snippets = f"{_notices_and_headers_sql('lines', 'marks')}, {_notices_and_headers_sql('sentences', 'sentence_marks')}"
    paragraphs = (
        rf"split(btrim(text, ' \t\r\n'), '\n\\s*\n', {_OPENING_PARAGRAPHS + 1})"
    )
    opening_paragraphs = (
        f"if(is_license_file, slice({paragraphs}, 1, {_OPENING_PARAGRAPHS}), array())"
    )
    full_text = "if(is_license_file, array(text), array())"
    notices = F.expr(
        f"array_distinct(concat({snippets}, {full_text}, {opening_paragraphs}))"
    )
    titles = F.expr(
        f"filter({opening_paragraphs}, paragraph -> paragraph RLIKE {quoted(_TITLE)})"
    )
    annotated = indexed.withColumns(
        {"notices": notices, "titles": titles, "row": F.monotonically_increasing_id()}
    )
    return annotated.drop("text", "lines", "marks", "sentences", "sentence_marks")


def _notice_indices(segments: str) -> Column:
    """Return the indices of the elements in the array column `segments` that contain a notice keyword."""
    is_notice = f"piece RLIKE {quoted('(?i)' + '|'.join(NOTICE_WORDS))}"
    return F.expr(
        f"array_compact(transform({segments}, (piece, i) -> if({is_notice}, i, NULL)))"
    )


def _notices_and_headers_sql(segments: str, indices: str) -> str:
    """Build SQL that selects the `segments` at `indices`, both individually and merged with nearby ones as headers."""
    starts = f"filter({indices}, (mark, i) -> (mark - get({indices}, i - 1) <= {_HEADER_GAP + 1}) IS NOT TRUE)"
    ends = f"filter({indices}, (mark, i) -> (get({indices}, i + 1) - mark <= {_HEADER_GAP + 1}) IS NOT TRUE)"
    headers = f"zip_with({starts}, {ends}, (top, end) -> concat_ws(' ', slice({segments}, top + 1, end - top + 1)))"
    return f"concat(transform({indices}, mark -> {segments}[mark]), {headers})"


def match_templates(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best-matching `license` for each of the distinct `notices` (`notice`, `text`) that matches a template.

    Also returns the cosine `similarity` and `evidence`, the similarity multiplied by the template's norm. Each
    licence's SPDX tag is added as an extra template. Terms used by fewer licences get a higher IDF. Out-of-vocabulary
    terms, such as names and years, get the minimum IDF.
    """
    entries = [
        (name, text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    template_rows = [(template_id, *row) for template_id, row in enumerate(entries)]
    templates_df = create_small_df(
        notices.sparkSession, template_rows, "template int, license string, text string"
    )
    template_tf = _term_frequencies(templates_df, ["template", "license"])
    idf = template_tf.groupBy("term").agg(
        (1 + F.log(len(templates) / F.count_distinct("license"))).alias("idf")
    )
    weighted = template_tf.join(idf, "term").selectExpr(
        "*",
        "tf * idf AS weight",
        "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS norm",
    )
    postings = F.collect_list(F.struct("template", "license", "weight", "norm")).alias(
        "postings"
    )
    vocabulary = materialize(weighted.groupBy("term", "idf").agg(postings))

    terms = join_lookup(
        _term_frequencies(notices, ["notice"]), vocabulary, ["term"], ["notice"], "left"
    )
    unit_weight = "tf * idf / sqrt(sum(pow(tf * coalesce(idf, 1), 2)) OVER (PARTITION BY notice)) AS unit_weight"
    products = terms.selectExpr("notice", "postings", unit_weight).selectExpr(
        "notice", "unit_weight", "inline(postings)"
    )
    scores = products.groupBy("notice", "template", "license").agg(
        F.expr("round(sum(unit_weight * weight / norm), 6) AS similarity"),
        F.expr("round(sum(unit_weight * weight), 6) AS evidence"),
    )
    best = F.max(F.struct("similarity", "license", "evidence")).alias("best")
    return (
        scores.filter(F.col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(best)
        .select("notice", "best.*")
    )


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the log-scaled frequency `tf` per text and `term`. Terms are words, version numbers and their bigrams."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> concat(word, ' ', next))"
    terms = texts.select(*keys, words.alias("words")).selectExpr(
        *keys, f"explode(concat(words, {bigrams})) AS term"
    )
    return (
        terms.filter("term IS NOT NULL")
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest licence file as `above` for each `repository` and `folder` with one in it or an ancestor."""
    license_files = files.filter("is_license_file").groupBy(
        "repository", F.col("folder").alias("ancestor")
    )
    folder_licenses = materialize(
        license_files.agg(F.max(F.struct("own", "path")).alias("file"))
    )
    folders = files.select("repository", "folder").dropna().distinct()
    depths = folders.selectExpr("*", "explode(sequence(0, size(folder))) AS depth")
    ancestors = depths.withColumn("ancestor", F.expr("slice(folder, 1, depth)"))
    matches = join_lookup(
        ancestors, folder_licenses, ["repository", "ancestor"], ["folder"]
    )
    return matches.groupBy("repository", "folder").agg(
        F.max_by("file", "depth").alias("above")
    )
