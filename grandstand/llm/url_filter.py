"""Allow or block URLs using glob rules, matching all rules in a single pass.

Each rule compiles to a sequence of states, and the states of all rules are packed into one bit vector of 64-bit
words. Each input byte advances all states with a shift and two masks (Shift-And with self-loops for wildcards;
Baeza-Yates and Gonnet 1992). Matching is linear in the URL length for any rule set and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract

from grandstand.llm.arrays import bytes_and_offsets
from grandstand.llm.text import lower_ascii

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
STATE_WORDS_AT_ONCE = 1 << 20

_GLOB_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_BYTES = np.arange(256)
_IS_SEGMENT_BYTE = (_BYTES != ord("/")) & (_BYTES != ord("?"))
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns a verdict to URLs whose canonical form fully matches ``glob``.

    The canonical form concatenates a dot, the lowercased host, the path and the query, e.g. ``.www.example.com/a?b=1``.
    In a glob, ``**`` matches any sequence of characters, ``*`` matches any sequence without ``/`` or ``?``, and ``?``
    matches one character other than ``/`` or ``?``. A backslash escapes the next character.
    """

    verdict: str
    glob: str
    name: str | None = None


def site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path), longest first. Each matches a path prefix on a host and its subdomains."""
    sorted_sites = sorted(
        ((host + path, verdict) for verdict, host, path in sites),
        key=lambda site: -len(site[0]),
    )
    return [
        UrlRule(verdict, "*." + re.sub(r"[*?\\]", r"\\\g<0>", name) + "**", name)
        for name, verdict in sorted_sites
    ]


class GlobAutomaton:
    """Globs compiled into Shift-And masks, using 64 bytes of memory per pattern byte."""

    def __init__(self, globs: Sequence[str]) -> None:
        n_words = sum(len(glob.encode()) + 1 for glob in globs) // 64 + 1
        self.enter, self.stay = np.zeros((2, 256, n_words), dtype=np.uint64)
        self.start, self.accept = np.zeros((2, n_words), dtype=np.uint64)
        last_states = []
        for glob in globs:
            last_states.append(
                self._add(glob, last_states[-1] + 1 if last_states else 0)
            )
        self.last_states = np.array(last_states, dtype=np.int64)

    def _add(self, glob: str, state: int) -> int:
        """Compile a glob starting at ``state`` and return its accepting state. No byte advances into a start state."""

        def set_state_bit(
            mask: np.ndarray, byte_selector: np.ndarray | int | None = None
        ) -> None:
            mask[byte_selector, state // 64] |= np.uint64(1 << state % 64)

        set_state_bit(self.start)
        for token in _GLOB_TOKEN.findall(glob):
            if token in ("*", "**"):
                set_state_bit(self.stay, _IS_SEGMENT_BYTE if token == "*" else _BYTES)
            elif token == "?":
                state += 1
                set_state_bit(self.enter, _IS_SEGMENT_BYTE & ~_IS_CONTINUATION_BYTE)
                set_state_bit(self.stay, _IS_CONTINUATION_BYTE)
            else:
                for byte in token[-1].encode():
                    state += 1
                    set_state_bit(self.enter, byte)
        set_state_bit(self.accept)
        return state

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the glob count if none matches."""
        batch_size = max(1, STATE_WORDS_AT_ONCE // len(self.start))
        return np.concatenate(
            [
                self._first_matches(texts[i : i + batch_size])
                for i in range(0, len(texts), batch_size)
            ]
        )

    def _first_matches(self, texts: pa.Array) -> np.ndarray:
        data, offsets = bytes_and_offsets(texts)
        # Sort by length so that the unfinished texts always form a trailing slice.
        order = np.argsort(np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self.start, (len(texts), 1))
        for position in range(lengths[-1]):
            n_done = np.searchsorted(lengths, position, side="right")
            active = states[n_done:]
            input_bytes = data[starts[n_done:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self.stay[input_bytes]
            active |= shifted & self.enter[input_bytes]

        accepted = states & self.accept
        first_word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), first_word]
        lowest_bit = np.frexp((bits & -bits).astype(np.float64))[1] - 1
        glob_indices = np.searchsorted(self.last_states, 64 * first_word + lowest_bit)
        return np.where(bits != 0, glob_indices, len(self.last_states))[
            np.argsort(order)
        ]


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    otherwise: str = "allow",
    key: str = "page_id",
) -> DataFrame:
    """Match URLs against the rules, returning ``key``, host, path, rule name, glob and verdict for each input row.

    The first matching rule takes precedence; if none matches, the verdict is ``otherwise``. A URL that is null, empty
    or missing ``://`` gets an empty host and path. URLs are never truncated. Duplicate rows and null keys are
    processed normally, other columns are ignored, and both ``rules`` and ``pages`` may be empty.
    """
    automaton = GlobAutomaton([rule.glob for rule in rules])
    rule_lookup = {
        "rule": pa.array([*(rule.name for rule in rules), None], pa.string()),
        "glob": pa.array([*(rule.glob for rule in rules), None], pa.string()),
        "verdict": pa.array(
            [*(rule.verdict for rule in rules), otherwise], pa.string()
        ),
    }

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rule_indices = automaton.first_matches(batch["canonical"])
            passthrough_cols = {name: batch[name] for name in ("key", "host", "path")}
            yield pa.record_batch(
                passthrough_cols
                | {
                    name: values.take(rule_indices)
                    for name, values in rule_lookup.items()
                }
            )

    host, path, query = (
        regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parts_df = pages.select(key, lower_ascii(host), path, query).toDF(
        "key", "host", "path", "query"
    )
    urls_df = parts_df.select(
        "key",
        "host",
        "path",
        concat(lit("."), "host", "path", "query").alias("canonical"),
    )
    schema = f"{urls_df.drop('canonical').schema.toDDL()}, rule string, glob string, verdict string"
    return urls_df.mapInArrow(match_partition, schema).withColumnRenamed("key", key)
