"""Parse raw chat transcripts into turns and render them in a canonical format.

Speaker markers vary between transcripts, and a line such as "Note: ..." can be mistaken for one. The parser uses a
hidden Markov model with two states per role: turn start and turn continuation. Its parameters are estimated from
counts in labelled transcripts, and Viterbi decoding finds the most likely state sequence over all lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.batches import with_computed_columns
from logkiln.llm.corpus import sanitise_text
from logkiln.operators.evaluation import materialize

ROLES = ("user", "assistant", "system", "tool")

# Supported speaker marker formats, each optionally preceded by a timestamp.
_SPEAKER_PATTERN = r"([^\W\d_][\w.'-]{0,19}(?: \w{1,12})?)"
_TIMESTAMP_PATTERN = r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"
_MARKER_PATTERNS = {
    "colon": rf"{_SPEAKER_PATTERN}:(?=\s|$)",
    "heading": rf"#{{1,4}} {_SPEAKER_PATTERN}:?(?=\s*$)",
    "bold": rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:)",
    "bracket": rf"\[{_SPEAKER_PATTERN}\]:?",
    "angle": rf"<\|?{_SPEAKER_PATTERN}\|?>",
}
_MARKER = re.compile(
    rf"{_TIMESTAMP_PATTERN}(?:{'|'.join(_MARKER_PATTERNS.values())}) ?"
)

_FEATURES = ("shape", "speaker", "habit", "setting", "length", "ending")
_PREVIOUS_STATE = "previous state"
_START_STATE = "start"
_SMOOTHING = 0.1

# Minimum fraction of lines a feature value must appear in, which caps each feature's vocabulary at 10,000 values.
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class _ParsedLine:
    """A line's raw text, its text without the speaker marker, and its values for `_FEATURES`."""

    whole: str
    spoken: str
    features: tuple[str, ...]


def _parse_lines(transcript: str) -> Iterator[_ParsedLine]:
    marker_styles = list(_MARKER_PATTERNS)
    first_style = None
    speaker_order = {}
    context = "first"
    for line in transcript.split("\n"):
        line = line.removesuffix("\r")
        style = ""
        speaker = ""
        marker_usage = ""
        body = line
        if marker := _MARKER.match(line):
            style = marker_styles[marker.lastindex - 1]
            speaker = marker[marker.lastindex].lower()
            body = line[marker.end() :]
            first_style = first_style or style
            # Consistency with the first marker's style and speaker order are informative even for unseen names.
            marker_usage = f"{style == first_style} {min(speaker_order.setdefault(speaker, len(speaker_order)), 3)}"
        content = body.strip()
        ending = content[-1:] if content[-1:] in "?.!:" else "other"
        yield _ParsedLine(
            line,
            body,
            (
                style,
                speaker,
                marker_usage,
                context,
                str(len(content).bit_length() // 2),
                ending,
            ),
        )
        context = (
            "after text" if content else "after marker" if marker else "after blank"
        )


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters as log-probabilities. State 2n starts a turn for role n, and state 2n + 1 continues it."""

    roles: tuple[str, ...]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: dict[tuple[str, str | None], np.ndarray]

    def turns(self, transcript: str) -> list[dict[str, str]]:
        """Split a transcript into turns, stripping speaker markers and surrounding whitespace."""
        lines = list(_parse_lines(transcript.strip())) if transcript.strip() else []
        turns = []
        for line, state in zip(
            lines, self.likeliest_states([line.features for line in lines])
        ):
            if state % 2:
                turns[-1][1].append(line.whole)
            else:
                turns.append((self.roles[state // 2], [line.spoken]))
        return [
            {"role": role, "content": "\n".join(turn_lines).strip()}
            for role, turn_lines in turns
        ]

    def emission(self, features: Sequence[str]) -> np.ndarray:
        """Return a line's emission log-probability for each state. Unknown values use the rare-value bucket."""
        return sum(
            self.emissions.get(key, self.emissions[key[0], None])
            for key in zip(_FEATURES, features)
        )

    def likeliest_states(self, observations: Sequence[tuple[str, ...]]) -> list[int]:
        """Return the Viterbi path for a sequence of per-line features. Ties go to the lower state index."""
        if not observations:
            return []
        emission_scores = {
            features: self.emission(features) for features in set(observations)
        }
        scores = self.initial + emission_scores[observations[0]]
        backpointers = np.zeros((len(observations), len(scores)), np.int16)
        for i in range(1, len(observations)):
            path_scores = scores[:, None] + self.transitions
            backpointers[i], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[observations[i]],
            )
        path = [int(scores.argmax())]
        for pointers in backpointers[:0:-1]:
            path.append(int(pointers[path[-1]]))
        return path[::-1]


def _count_events(
    roles: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text, turn_starts in zip(
            batch["text"].to_pylist(), batch["turn_starts"].to_pylist()
        ):
            start_roles = {
                start["line"]: start["role"] for start in turn_starts or () if start
            }
            if 0 not in start_roles or not set(start_roles.values()) <= set(roles):
                continue
            state = _START_STATE
            for i, line in enumerate(_parse_lines(text)):
                prev_state, state = state, (
                    2 * roles.index(start_roles[i]) if i in start_roles else state | 1
                )
                counts.update((state, *pair) for pair in zip(_FEATURES, line.features))
                counts[state, _PREVIOUS_STATE, str(prev_state)] += 1
        if counts:
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())],
                ["state", "feature", "value", "lines"],
            )


def train_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM on all rows of `text` and `turn_starts`, an array of (0-based `line`, `role`).

    A row is skipped if no turn starts on its first line or if a role is null or not in `roles`. Rows are not
    deduplicated. With no examples, the model starts a turn for the first role at every marker.
    """
    roles = tuple(roles)
    examples = labelled_df.select(sanitise_text().alias("text"), "turn_starts")
    events = examples.mapInArrow(
        partial(_count_events, roles),
        "state long, feature string, value string, lines long",
    )
    counts = materialize(
        events.groupBy("state", "feature", "value").agg(F.sum("lines").alias("lines")),
        total=f"coalesce(sum(if(feature = '{_PREVIOUS_STATE}', lines, 0)), 0)",
    )
    min_lines = max(2, _MIN_PROBABILITY * counts.metrics["total"])
    is_common = f"feature = '{_PREVIOUS_STATE}' OR sum(lines) OVER (PARTITION BY feature, value) >= {min_lines}"
    pooled = counts.frame.withColumn("value", F.expr(f"if({is_common}, value, NULL)"))
    return _estimate_model(
        roles, pooled.groupBy("state", "feature", "value").sum("lines").collect()
    )


def _estimate_model(
    roles: tuple[str, ...], counts: Sequence[tuple[int, str, str | None, int]]
) -> TranscriptModel:
    states = np.arange(2 * len(roles))
    is_turn_start = states % 2 == 0
    tables = {
        feature: {None: np.full(len(states), _SMOOTHING)}
        for feature in (*_FEATURES, _PREVIOUS_STATE)
    }
    # One pseudocount per state encodes the prior that turn starts have a marker and continuation lines do not.
    tables["shape"] = {
        None: _SMOOTHING + is_turn_start,
        "": _SMOOTHING + ~is_turn_start,
    }
    for state, feature, value, line_count in counts:
        tables[feature].setdefault(value, np.full(len(states), _SMOOTHING))[
            state
        ] += line_count
    is_role_seen = np.isin(states // 2, [state // 2 for state, *_ in counts] or [0])

    def estimate_transitions(prev_state: str, is_allowed: np.ndarray) -> np.ndarray:
        transition_counts = tables[_PREVIOUS_STATE].get(
            prev_state, tables[_PREVIOUS_STATE][None]
        )
        return np.where(
            is_allowed,
            np.log(transition_counts / transition_counts[is_allowed].sum()),
            -np.inf,
        )

    transitions = np.array(
        [
            estimate_transitions(
                str(state), is_turn_start & is_role_seen | (states == state | 1)
            )
            for state in states
        ]
    )
    emissions = {}
    for feature in _FEATURES:
        total = sum(tables[feature].values())
        emissions |= {
            (feature, value): np.log(line_counts / total)
            for value, line_counts in tables[feature].items()
        }
    return TranscriptModel(
        roles,
        estimate_transitions(_START_STATE, is_turn_start & is_role_seen),
        transitions,
        emissions,
    )


def render_chatml(turns: Column) -> Column:
    """Render an array of (`role`, `content`) as ChatML, escaping any control tokens in the content."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "< |$1|>"
        )
        return F.concat_ws(
            "",
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit("<|im_end|>\n"),
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add `turns`, the (`role`, `content`) array that `model` parses from `text`, and `chat`, its ChatML rendering.

    Needs no shuffle, and time and memory are linear in text length. Results depend only on `text`, so duplicate rows
    get equal results and nulls in other columns have no effect. A null or blank text has no turns and an empty `chat`.
    """

    def parse_batch(texts: pa.Array) -> list[list]:
        return [list(map(model.turns, texts.to_pylist()))]

    with_turns = with_computed_columns(
        transcripts,
        sanitise_text(),
        parse_batch,
        "turns array<struct<role string, content string>>",
    )
    return with_turns.withColumn("chat", render_chatml(F.col("turns")))
