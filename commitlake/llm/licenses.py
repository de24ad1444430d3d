"""Licence scanning: templates with optional and replaceable regions are compiled into word-level automata.

ASCII letters are lower-cased, and a word is a run of ASCII letters, digits and non-ASCII characters.
"""

import heapq
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from commitlake.llm.arrays import lookup_indices, to_struct_array
from commitlake.llm.license_templates import TEMPLATES, Template
from commitlake.llm.words import byte_class, split_words, text_udf

# Default word limit for a replaceable region. A region can override it with its ``words`` attribute.
MAX_REPLACED_WORDS = 30

_WORD_BYTE_PATTERN = rb"[0-9A-Za-z\x80-\xff]"
_WORD_BYTES = byte_class(_WORD_BYTE_PATTERN)
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCHES_TYPE = """ARRAY<STRUCT<
    first_word: BIGINT, last_word: BIGINT, label: STRING, confidence: DOUBLE, replaced: MAP<STRING, STRING>>>"""


class _OptionalState(NamedTuple):
    """The start of an optional region, which can be skipped by jumping to the state at index ``end``."""

    end: int


class _ReplaceableState(NamedTuple):
    """A state that consumes up to ``most_words`` words which, joined by spaces, match ``pattern``."""

    name: str
    pattern: re.Pattern
    most_words: int

    @classmethod
    def parse(cls, tag: str) -> Self:
        fields = dict(re.findall(r'(\w+)="(.*?)"(?:;|$)', tag, re.DOTALL))
        pattern = re.compile(fields.get("match", ".*"), re.IGNORECASE)
        return cls(
            fields.get("name", ""),
            pattern,
            int(fields.get("words", MAX_REPLACED_WORDS)),
        )


class TemplateAutomaton:
    """A template compiled into a sequence of states: literal words, optional regions and replaceable regions."""

    def __init__(self, markup: str):
        self.states: list[str | _OptionalState | _ReplaceableState] = []
        # The anchor is the longest run of mandatory words, so every match contains it. It starts at ``anchor_state``.
        self.anchor: list[str] = []
        anchor_state, optional_stack = 0, []
        for index, part in enumerate(_TAG_PATTERN.split(markup)):
            if index % 2 == 0:
                words = [
                    word.decode()
                    for word in re.findall(
                        _WORD_BYTE_PATTERN + b"+", part.encode().lower()
                    )
                ]
                if not optional_stack and len(words) > len(self.anchor):
                    self.anchor, anchor_state = words, len(self.states)
                self.states += words
            elif part == "beginOptional":
                optional_stack.append(len(self.states))
                self.states.append(_OptionalState(end=0))
            elif part == "endOptional" and optional_stack:
                self.states[optional_stack.pop()] = _OptionalState(end=len(self.states))
            elif part.startswith("var;"):
                self.states.append(_ReplaceableState.parse(part))
            else:
                raise ValueError(f"Unexpected <<{part}>> in a licence template")
        if optional_stack or not self.anchor:
            raise ValueError(
                "A licence template must close its optional regions and have a mandatory word"
            )
        # Maximum number of words in a match: before the anchor (``lead``) and in total (``span``).
        self.lead, self.span = (
            _max_word_count(states)
            for states in (self.states[:anchor_state], self.states)
        )

    def match(
        self, words: Sequence[str], start: int
    ) -> tuple[int, dict[str, str]] | None:
        """Return the end position and captured regions of the longest match from ``start``, or None if none exists."""
        longest_match = None
        visited = {(0, start): {}}
        heap = [(0, start)]
        while heap:
            state, pos = node = heapq.heappop(heap)
            if state == len(self.states):
                longest_match = pos, visited[node]
                continue
            for next_node, captures in self._moves(words, state, pos):
                if next_node not in visited:
                    visited[next_node] = visited[node] | captures
                    heapq.heappush(heap, next_node)
        return longest_match

    def _moves(
        self, words: Sequence[str], state: int, pos: int
    ) -> Iterator[tuple[tuple[int, int], dict[str, str]]]:
        match self.states[state]:
            case _OptionalState(end):
                yield (state + 1, pos), {}
                yield (end, pos), {}
            case _ReplaceableState(name, pattern, max_words):
                for stop in range(pos, min(pos + max_words, len(words)) + 1):
                    if pattern.fullmatch(value := " ".join(words[pos:stop])):
                        yield (state + 1, stop), {name: value}
            case word if pos < len(words) and words[pos] == word:
                yield (state + 1, pos + 1), {}


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, licence ``matches``, sorted ``labels`` and highest ``score``.

    A template matches when all its mandatory words appear exactly and in order. Each match has a zero-based
    ``first_word`` and ``last_word``, the template's ``label`` and ``confidence``, and a ``replaced`` map of the words
    captured by each named region, such as the version. No shuffle is required.

    Null and empty texts have no words, no matches and score 0. Long texts are not truncated. Templates that match at
    the same position are all reported. Duplicate rows and null ids each produce an output row, and empty input
    returns no rows. Other columns are ignored, regardless of name.
    """
    scan = text_udf(
        _LicenseScanner(templates).scan, f"n_words BIGINT, matches {_MATCHES_TYPE}"
    )("text")
    return documents.select("doc_id", scan.alias("scan")).select(
        "doc_id",
        "scan.*",
        F.array_sort(F.array_distinct("scan.matches.label")).alias("labels"),
        F.zeroifnull(F.array_max("scan.matches.confidence")).alias("score"),
    )


class _LicenseScanner:
    """Finds the anchors of all templates with vectorised operations, and runs the automata only around them."""

    def __init__(self, templates: Sequence[Template]):
        self._automata = [
            (template, TemplateAutomaton(template.markup)) for template in templates
        ]
        self._numbers: dict[str, int] = {}
        for _, automaton in self._automata:
            for word in automaton.anchor:
                self._numbers.setdefault(word, len(self._numbers))
        self._matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and licence matches for each text."""
        words = split_words(pc.ascii_lower(texts), _WORD_BYTES)
        word_ids = lookup_indices(
            words.words, pa.array(list(self._numbers), words.words.type)
        )
        known_positions = np.flatnonzero(word_ids >= 0)
        matches_by_text = [{} for _ in range(len(texts))]
        for template, automaton in self._automata:
            for anchor_pos in self._anchors(
                automaton, known_positions, word_ids[known_positions]
            ):
                text_index = np.searchsorted(words.offsets, anchor_pos, "right") - 1
                text_start, text_end = words.offsets[text_index : text_index + 2]
                window_start = max(text_start, anchor_pos - automaton.lead)
                window = words.words[
                    window_start : min(text_end, anchor_pos + automaton.span)
                ].to_pylist()
                for start in range(anchor_pos - window_start + 1):
                    if result := automaton.match(window, start):
                        span = (
                            window_start - text_start + start,
                            window_start - text_start + result[0] - 1,
                        )
                        matches_by_text[text_index][
                            *span, template.label, template.confidence
                        ] = result[1]
        match_lists = [
            [(*key, list(matches[key].items())) for key in sorted(matches)]
            for matches in matches_by_text
        ]
        return to_struct_array(
            n_words=words.counts, matches=pa.array(match_lists, self._matches_type)
        )

    def _anchors(
        self, automaton: TemplateAutomaton, positions: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the start positions of this automaton's anchor, given the positions and ids of all anchor words."""
        first, *rest = (self._numbers[word] for word in automaton.anchor)
        starts = np.flatnonzero(word_ids[: max(len(word_ids) - len(rest), 0)] == first)
        for offset, word_id in enumerate(rest, 1):
            starts = starts[word_ids[starts + offset] == word_id]
        return positions[
            starts[positions[starts + len(rest)] - positions[starts] == len(rest)]
        ]


def _max_word_count(states: Sequence[str | _OptionalState | _ReplaceableState]) -> int:
    return sum(
        (
            state.most_words
            if isinstance(state, _ReplaceableState)
            else isinstance(state, str)
        )
        for state in states
    )
