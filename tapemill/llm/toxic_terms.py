"""Weighted lexicon matching for texts that may contain obfuscated terms."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

from tapemill.llm.words import CharNormalizer, plain_character


def _with_plurals(nouns: str) -> list[str]:
    return [
        form
        for noun in nouns.split()
        for form in (noun, noun + ("es" if noun.endswith(("s", "ch")) else "s"))
    ]


# Common English insults, weighted by how rarely they are benign. Labelled data adjusts these weights.
SEED_TERMS = {
    **dict.fromkeys(
        _with_plurals(
            "asshole bastard bitch cretin dumbass idiot imbecile moron scumbag"
        ),
        0.9,
    ),
    **dict.fromkeys(("drop dead", "go to hell", "kill yourself", "piece of shit"), 0.9),
    **dict.fromkeys(
        _with_plurals("freak jerk loser")
        + "dumb pathetic scum stupid worthless".split(),
        0.5,
    ),
    **dict.fromkeys("clown disgusting filthy garbage trash ugly".split(), 0.3),
}

# Allowlist of benign phrases. Matches inside these phrases are ignored.
EXCEPTIONS = (
    "bastard file",
    "circus clown",
    "clown fish",
    "dumb waiter",
    "freak accident",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash can",
    "ugly duckling",
)

# Map Cyrillic and Greek homoglyphs, and leetspeak digits, to the Latin letters they imitate.
_HOMOGLYPHS = dict(
    zip("авекмнорстухѕіјԁԛԝαβεικνορτυχΕΖΗΜΝΥ", "abekmhopctyxsijdqwabeikvoptuxezhmny")
)
_DIGITS = dict(zip("0134578", "oieastb"))

# Symbols stand for letters only inside a word, or as a leading dollar sign; elsewhere they are punctuation.
_SYMBOLS = str.maketrans("@$!|", "asii")
_SYMBOLS_IN_WORD = re.compile(r"[@$!|](?:(?<=\w.)[@$!|]*+(?=\w)|(?<=\$)(?=[^\W\d]))")

# Shorter words spelled letter by letter are indistinguishable from initials.
_MIN_SPELLED_LETTERS = 4


def _skeleton(character: str) -> str:
    """Return a character's canonical lookalike. Accents are kept to distinguish words; l maps to i, as 1 can be either."""
    if len(normalized := unicodedata.normalize("NFKC", character)) == 1:
        character = normalized
    plain = plain_character(_HOMOGLYPHS.get(character, character))
    return _HOMOGLYPHS.get(plain) or _DIGITS.get(plain) or plain.replace("l", "i")


class Deobfuscator(CharNormalizer):
    """Normalizes case, homoglyphs, digit and symbol substitutions, invisible characters and punctuation."""

    def __init__(self):
        super().__init__(_skeleton)

    def __call__(self, text: str) -> str:
        return super().__call__(
            _SYMBOLS_IN_WORD.sub(lambda match: match[0].translate(_SYMBOLS), text)
        )


def with_spaced_variants(weights: Mapping[str, float]) -> dict[str, float]:
    """Return the terms plus an equally weighted spaced variant of each whole word, to match "j.e.r.k" or "j e r k"."""
    words = {
        term[1:-1]: weight
        for term, weight in weights.items()
        if term.endswith(" ") and term[1:-1].isalpha()
    }
    spaced_variants = {
        f" {' '.join(word)} ": weight
        for word, weight in words.items()
        if len(word) >= _MIN_SPELLED_LETTERS
    }
    return {**spaced_variants, **weights}


class TermMatcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton.

    Terms must be in the normalized, space-delimited form that ``Deobfuscator`` produces. A term without a trailing
    space is a stem, which matches as a prefix of longer words.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term, weight in {
            **weights,
            **dict.fromkeys(map(Deobfuscator(), exceptions)),
        }.items():
            self._automaton.add_word(term, (term, weight))
        self._automaton.make_automaton()

    def matches(self, normalized_text: str) -> list[tuple[float, str]]:
        """Return ``(weight, term)`` for the highest-weighted match starting at each word, outside exception phrases."""
        candidates, exception_ends = [], {}
        for end, (term, weight) in (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        ):
            start = end + 1 - len(term)
            if weight is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            elif term.endswith(" ") or normalized_text[end + 1] != " ":
                candidates.append((weight, term, start, end))
        best_by_start = {}
        for weight, term, start, end in sorted(candidates):
            if end > exception_ends.get(start, 0):
                best_by_start[start] = weight, term
        return list(best_by_start.values())

    def unexcused_words(self, normalized_text: str) -> list[str]:
        """Return the words that are not part of an exception phrase."""
        hits = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        words = []
        cursor = 0
        for start, end in sorted(
            (end + 1 - len(term), end) for end, (term, weight) in hits if weight is None
        ):
            words += normalized_text[cursor:start].split()
            cursor = max(cursor, end)
        return words + normalized_text[cursor:].split()
