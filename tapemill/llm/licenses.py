"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

A text is split into sentences, each is normalised and mapped to the identifier of a known licence sentence, and the
sequence of identifiers is matched against ordered rules. Line wrapping, comment markers and the copyright holder's
name do not affect the result, while adding or removing a clause yields a different licence.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapemill.llm.batches import annotate
from tapemill.llm.license_rules import (
    CATEGORIES,
    CATEGORY_PATTERNS,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
)

_SENTENCE_END = re.compile(r"[.!?](?<!\b[vV]\.)(?<!!!)(?=\s)|\n[^\w\n]*\n")
_KEYWORD = re.compile(KEYWORDS, re.IGNORECASE)
_SENTENCE_REGEXES = {
    identifier: re.compile(rf"\b(?:{pattern})\b")
    for identifier, pattern in SENTENCE_PATTERNS.items()
}
_SPDX_TAG = re.compile(
    r"(?i:SPDX-License-Identifier):? *\(?([\w.+-]*[\w+](?: (?:OR|AND|WITH) [\w.+-]*[\w+])*)"
)

# Maps each Creative Commons suffix to a regex for the spellings of its condition.
_CC_CONDITIONS = {"-NC": "nc|commercial", "-ND": "nd|deriv", "-SA": "sa|alike"}

_NOTICE = pa.struct({"license": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SCAN_SCHEMA = pa.schema(
    {
        "licenses": pa.list_(pa.string()),
        "license_category": pa.string(),
        "notices": pa.list_(_NOTICE),
    }
)


class _Sentence(NamedTuple):
    identifier: str
    number: int
    start: int
    end: int
    details: Mapping[str, str]


def _normalize_sentence(sentence: str) -> str:
    return " ".join(re.findall(r"[^\W_]+(?:(?<=\d)\.\d+)?", sentence.lower())).replace(
        "licence", "license"
    )


def _find_known_sentences(text: str) -> Iterator[_Sentence]:
    """Yield known licence sentences in order. One span can contain several if sentence punctuation is missing."""
    boundaries = [
        0,
        *(delimiter.end() for delimiter in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    spans = (
        (start, end)
        for start, end in pairwise(boundaries)
        if any(map(str.isalpha, text[start:end]))
    )
    for index, (start, end) in enumerate(spans):
        if not _KEYWORD.search(sentence := text[start:end]):
            continue
        normalized, tags, last_match_end = (
            _normalize_sentence(sentence),
            iter(_SPDX_TAG.findall(sentence)),
            0,
        )
        trimmed_span = end - len(sentence.lstrip()), start + len(sentence.rstrip())
        matches = [
            (match, identifier)
            for identifier, pattern in _SENTENCE_REGEXES.items()
            for match in pattern.finditer(normalized)
        ]
        for match, identifier in sorted(
            matches, key=lambda hit: (hit[0].start(), -hit[0].end())
        ):
            details = {
                name: value for name, value in match.groupdict().items() if value
            }
            if match.start() >= last_match_end and (
                identifier != "spdx_tag" or details.setdefault("tag", next(tags, ""))
            ):
                last_match_end = match.end()
                yield _Sentence(identifier, index, *trimmed_span, details)


def _match_rule_steps(
    steps: Sequence[str], sentences: Sequence[_Sentence], start: int, max_gap: int
) -> list[_Sentence]:
    """Return the sentences that match a rule's steps from index ``start``, or an empty list if there is no match."""
    matched: list[_Sentence] = []
    for step in steps:
        candidate = (
            sentences[start + len(matched)]
            if start + len(matched) < len(sentences)
            else None
        )
        is_within_gap = candidate and (
            not matched or candidate.number - matched[-1].number <= max_gap + 1
        )
        if is_within_gap and candidate.identifier == step.rstrip("?"):
            matched.append(candidate)
        elif not step.endswith("?"):
            return []
    return matched


def _name(template: str, sentences: Sequence[_Sentence]) -> str:
    details = {
        name: value
        for sentence in sentences
        for name, value in sentence.details.items()
    }
    version = f"-{float(details['version']):.1f}" if "version" in details else ""
    return template.format(
        tag=details.get("tag"),
        clauses=details.get("clauses"),
        version=version,
        family=details.get("family", "")[:1].upper(),
        later=version and ("-or-later" if "later" in details else "-only"),
        terms="".join(
            suffix
            for suffix, pattern in _CC_CONDITIONS.items()
            if re.search(pattern, details.get("terms", ""))
        ),
    )


def find_notices(text: str, max_gap: int = 2) -> list[tuple[str, int, int]]:
    """Return the licence, start offset and exclusive end offset of each notice in ``text``, ordered by position."""
    sentences = list(_find_known_sentences(text))
    notices = []
    for rule in RULES:
        steps = rule.sentences.split()
        unmatched = []
        index = 0
        while index < len(sentences):
            if matched := _match_rule_steps(steps, sentences, index, max_gap):
                notices.append(
                    (_name(rule.name, matched), matched[0].start, matched[-1].end)
                )
            else:
                unmatched.append(sentences[index])
            index += len(matched) or 1
        sentences = unmatched
    return sorted(notices, key=lambda notice: notice[1:])


def category_of(expression: str) -> str:
    """Return the category of a licence expression: the least restrictive for OR, the most restrictive for AND."""

    def get_rank(name: str) -> int:
        return next(
            CATEGORIES.index(category)
            for category, pattern in CATEGORY_PATTERNS.items()
            if re.search(pattern, name)
        )

    return CATEGORIES[
        min(
            max(map(get_rank, alternative.split(" AND ")))
            for alternative in expression.split(" OR ")
        )
    ]


def scan_licenses(docs: DataFrame, max_gap: int = 2) -> DataFrame:
    """Add the ``licenses`` declared anywhere in ``text``, the strictest ``license_category``, and the ``notices``.

    Licences are sorted, distinct SPDX identifiers; the version is omitted if the notice has none. Each notice has a
    ``license``, a ``start`` and an exclusive ``end``, in code points. Up to ``max_gap`` unrecognised sentences may
    separate consecutive sentences of a rule. Merely mentioning a licence does not count as a declaration.

    Texts that are null, empty or have no notice get no licences and the category ``none``. Every row, including
    duplicates, is scanned independently and kept. Existing columns with any of the three output names are replaced,
    and empty input produces empty output.
    """

    def summarize_notices(notices: list[tuple[str, int, int]]) -> tuple:
        names = sorted({name for name, _, _ in notices})
        return (
            names,
            max(map(category_of, names), key=CATEGORIES.index, default="none"),
            notices,
        )

    def scan_batch(texts: pa.Array) -> pa.RecordBatch:
        keyword_mask = pc.match_substring_regex(
            texts, KEYWORDS, ignore_case=True
        ).to_pylist()
        notices_per_text = (
            find_notices(text.as_py(), max_gap) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        )
        return pa.RecordBatch.from_struct_array(
            pa.array(
                list(map(summarize_notices, notices_per_text)), pa.struct(_SCAN_SCHEMA)
            )
        )

    return annotate(docs, scan_batch, _SCAN_SCHEMA)
