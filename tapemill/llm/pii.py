"""Detect and redact personal data (PII) with a semi-Markov conditional random field.

Regex patterns detect plain email addresses, IP addresses, card and phone numbers. The model adds entities that need
context: obfuscated emails, national phone formats, adjacent numbers, account numbers, secrets, names and street
addresses. Its candidates are all short token spans that overlap a cue, such as a run of digits or capitalised words.
"""

import ipaddress
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapemill.llm.batches import annotate
from tapemill.llm.pii_examples import (
    GIVEN_NAMES,
    KEY_PREFIXES,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    STREETS,
    TITLES,
    generate_examples,
)
from tapemill.llm.pii_patterns import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    iban_remainder,
    is_card_number,
)
from tapemill.llm.semi_crf import BLOCK_TOKENS, MAX_TOKENS, Segment, SemiCrf, train

KINDS = (*BASE_KINDS, "iban", "ssn", "secret", "name", "address")

# Enumerated explicitly because Python and Arrow regexes share no syntax for Unicode upper- and lowercase classes.
_UPPER, _LOWER = (
    "".join(filter(is_case, map(chr, range(2**16))))
    for is_case in (str.istitle, str.islower)
)
_CAPITALISED = f"[{_UPPER}][{_LOWER}\u0300-\u036f]+"
_KEY = re.compile(rf"\b(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9]{{16}}")
_CUE = re.compile(
    "|".join(
        (
            r"\d(?:[ ().-]{0,2}\d){6,}",
            r"\d[A-Za-z0-9]{11}|[A-Za-z0-9]{11}\d",
            r"\w@\w|(?i:\bdot\b|[\[(]at[\])])",
            r"[0-9A-Fa-f]::?[0-9A-Fa-f]{1,4}:",
            r"(?i:password|secret|token|key)[\"']? ?[:=] ?[\"']?\w",
            _KEY.pattern,
            rf"\b(?:{'|'.join(TITLES)}|name is)\.? [{_UPPER}]",
            rf"{_CAPITALISED}(?: (?:[{_UPPER}](?:\. |['’]))?{_CAPITALISED})+",
            rf"\d (?:{_CAPITALISED} ){{1,3}}(?:{'|'.join(STREETS)})\b",
            rf"(?:{'|'.join((*STREET_SUFFIXES, *map(str.title, STREET_SUFFIXES)))})\.? \d",
            rf"\b(?:{'|'.join(STREET_PREFIXES)}) (?:[a-z]{{1,5}}[ '’]){{0,2}}[{_UPPER}]",
        )
    ),
    re.ASCII,
)
_TOKEN = re.compile(r"(?:\+(?=[0-9])|\((?=[0-9]{2,4}\)))?[^\W_]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_PII_SPANS_SCHEMA = pa.schema({"base_spans": _SPANS, "spans": _SPANS})


def _token_shape(token: str) -> str:
    """Classify a token by digit count, known key prefix, alphanumeric length, word list or letter case."""
    if (digits := token.lstrip("+(")).isdigit():
        return f"{token[: -len(digits)]}{min(len(digits), 20)}"
    if _KEY.match(token):
        return "key"
    if not token.isalpha():
        return "m" * min(len(token).bit_length(), 5)
    if token.lower() in ("at", "dot"):
        return token.lower()
    if token in STREETS or token in TITLES:
        return "street" if token in STREETS else "title"
    if token in STREET_PREFIXES:
        return "street opener"
    if token.istitle() and token in GIVEN_NAMES:
        return "given name"
    if token.istitle() and token.lower().endswith(STREET_SUFFIXES):
        return "street ending"
    return "upper" if token.isupper() else "capitalised" if token.istitle() else "lower"


def _validation_feature(span: str) -> str:
    """Return the result of validating the whole span as a card number, IBAN or IP address."""
    compact = span.replace(" ", "").replace("-", "")
    if compact.isascii() and compact.isdigit():
        return (
            "card"
            if is_card_number(compact)
            else "no card" if len(compact) >= 13 else ""
        )
    if _IBAN.fullmatch(compact):
        return "iban" if iban_remainder(compact) == 1 else ""
    if " " in span or span.count(".") + span.count(":") < 3:
        return ""
    try:
        return f"ip{ipaddress.ip_address(span).version}"
    except ValueError:
        return "no ip"


class _Passage:
    """A token window covering all candidate spans around a group of nearby cue tokens, indexed by ``cued``."""

    _MARGIN = 2

    def __init__(
        self, text: str, tokens: Sequence[tuple[int, int]], cue_indices: Sequence[int]
    ):
        first = max(cue_indices[0] - MAX_TOKENS + 1, 0)
        end = min(cue_indices[-1] + MAX_TOKENS, len(tokens))
        self.text = text
        self.tokens = tokens[first:end]
        self.cued = [index - first for index in cue_indices]
        # Features also use two tokens before a span and one after; pad with empty tokens at the text boundaries.
        padded = [(0, 0)] * (self._MARGIN - first) + [
            *tokens[max(first - self._MARGIN, 0) : end + 1],
            (len(text),) * 2,
        ]
        self._words = [
            text[start:stop].lower() if text[start:stop].isalpha() else ""
            for start, stop in padded
        ]
        self._shapes = [_token_shape(text[start:stop]) for start, stop in padded]
        gaps = (
            text[left[1] : right[0]] for left, right in zip(padded[:1] + padded, padded)
        )
        self._gaps = [re.sub(r"(.)\1+", r"\1", gap)[:4] for gap in gaps]

    def __len__(self) -> int:
        return len(self.tokens)

    def places(self, starts: range) -> Iterator[tuple[int, int]]:
        """Yield (start, length) for each span of up to ``MAX_TOKENS`` that begins in ``starts`` and has a cue token."""
        for start in range(starts.start, min(starts.stop, self.cued[-1] + 1)):
            cue = self.cued[bisect_left(self.cued, start)]
            for end in range(cue + 1, min(start + MAX_TOKENS, len(self)) + 1):
                yield start, end - start

    def candidates(self, starts: range) -> Iterator[tuple[int, int, tuple]]:
        """Yield (start, length, features) for each span from ``places``."""
        return (
            (start, length, self._features(start, start + length))
            for start, length in self.places(starts)
        )

    def span(self, segment: Segment) -> Span:
        """Convert a token segment to a character span in the text."""
        last = segment.start + segment.length - 1
        return Span(
            KINDS[segment.label - 1],
            self.tokens[segment.start][0],
            self.tokens[last][1],
        )

    def _features(self, start: int, end: int) -> tuple:
        validity = _validation_feature(
            self.text[self.tokens[start][0] : self.tokens[end - 1][1]]
        )
        first = start + self._MARGIN
        stop = end + self._MARGIN
        words = self._words
        shapes = self._shapes
        gaps = self._gaps
        span_shapes = tuple(shapes[first:stop])
        seps = tuple(gaps[first + 1 : stop])
        n_plain_words = sum(map(span_shapes.count, ("lower", "upper", "capitalised")))
        return (
            # Bias term and whole-span features.
            (),
            validity,
            (validity, len(span_shapes)),
            (validity, span_shapes),
            (validity, span_shapes, seps),
            seps,
            (frozenset(seps), min(n_plain_words, 3)),
            (
                span_shapes.count("at") + seps.count("@"),
                min(span_shapes.count("dot") + seps.count("."), 1),
                " " in seps,
            ),
            # Boundary features, inside and outside the span.
            (span_shapes[:2], seps[:1]),
            (span_shapes[-2:], seps[-1:]),
            gaps[first],
            gaps[stop][:1] if gaps[stop].strip() == gaps[stop] else "apart",
            (shapes[first - 1], gaps[first], span_shapes[0]),
            (span_shapes[-1], gaps[stop], shapes[stop]),
            (shapes[first - 1], span_shapes),
            # Lexical features: the preceding words and the span's first and last word.
            words[first - 1],
            (words[first - 1], len(span_shapes)),
            words[first - 2],
            words[first],
            words[stop - 1],
        )


def _iter_candidate_passages(text: str) -> Iterator[_Passage]:
    """Yield the passages around the text's cues. Cues whose candidate spans could touch share a passage."""
    tokens = [token.span() for token in _TOKEN.finditer(text)]
    starts = [start for start, _ in tokens]
    ends = [end for _, end in tokens]
    cue_ranges = (
        range(bisect_right(ends, cue.start()), bisect_left(starts, cue.end()))
        for cue in _CUE.finditer(text)
    )
    cue_indices: list[int] = []
    for index in sorted({index for indices in cue_ranges for index in indices}):
        if cue_indices and index - cue_indices[-1] >= 2 * MAX_TOKENS:
            yield _Passage(text, tokens, cue_indices)
            cue_indices = []
        cue_indices.append(index)
    if cue_indices:
        yield _Passage(text, tokens, cue_indices)


def train_model(
    examples: Iterable[tuple[str, Sequence[Span]]], max_examples: int = 20_000
) -> SemiCrf:
    """Fit the model on the first ``max_examples`` short texts, each labelled with disjoint spans of ``KINDS``.

    Spans that overlap no cue or end inside a token are not candidates and cannot be learned.
    """
    training_data = []
    for text, spans in islice(examples, max_examples):
        labels = {(start, end): KINDS.index(kind) + 1 for kind, start, end in spans}
        for passage in _iter_candidate_passages(text):
            candidates, tokens = passage.places(range(len(passage))), passage.tokens
            token_spans = {
                (tokens[start][0], tokens[start + n - 1][1]): (start, n)
                for start, n in candidates
            }
            entities = [
                Segment(*token_spans[span], label)
                for span, label in labels.items()
                if span in token_spans
            ]
            training_data.append((passage, entities))
    return train(training_data, len(KINDS) + 1)


@cache
def default_model() -> SemiCrf:
    """Return a model fitted on 3,000 synthetic sentences. Training takes a few seconds, once per application."""
    return train_model(generate_examples(3000))


def predict_spans(
    text: str, model: SemiCrf, block_tokens: int = BLOCK_TOKENS
) -> Iterator[Span]:
    """Yield the predicted spans for one text. ``block_tokens`` limits memory use without affecting the result."""
    for passage in _iter_candidate_passages(text):
        yield from map(
            passage.span, model.decode(model.lattices(passage, block_tokens))
        )


def _detect_spans(
    texts: pa.Array, model: SemiCrf
) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield (regex spans, all spans) for each text, omitting model spans that the regex spans fully cover."""
    base_mask, cue_mask = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (PREFILTER_PATTERN, _CUE.pattern)
    )
    for value, passes_prefilter, has_cue in zip(texts, base_mask, cue_mask):
        text = value.as_py() if passes_prefilter or has_cue else ""
        base = list(base_spans(text)) if passes_prefilter else []
        covered = {offset for span in base for offset in range(span.start, span.end)}
        predicted = predict_spans(text, model) if has_cue else ()
        added = [
            span
            for span in predicted
            if not covered.issuperset(range(span.start, span.end))
        ]
        yield base, sorted(
            base + added,
            key=lambda span: (KINDS.index(span.kind), span.start, span.end),
        )


def find_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Add ``base_spans`` (regex matches over the full ``text``) and ``spans`` (those plus the model's predictions).

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by kind in ``KINDS``
    order, then by start. Null or empty text has no spans. Rows are processed independently and all are kept, including
    duplicates. Existing columns with either name are overwritten, and empty input gives empty output.
    """
    model = model or default_model()

    def detect_batch(texts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(list(_detect_spans(texts, model)), pa.struct(_PII_SPANS_SCHEMA))
        )

    return annotate(docs, detect_batch, _PII_SPANS_SCHEMA)


def _redact_text(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null texts stay null, and all rows and other columns
    are preserved.
    """
    model, schema = model or default_model(), pa.schema({"text": pa.string()})

    def redact_batch(texts: pa.Array) -> pa.RecordBatch:
        detections = zip(texts.to_pylist(), _detect_spans(texts, model))
        return pa.record_batch(
            [[text and _redact_text(text, spans) for text, (_, spans) in detections]],
            schema,
        )

    return annotate(docs, redact_batch, schema)
