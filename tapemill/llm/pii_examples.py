"""Synthetic training sentences for the PII model, so that training needs no real personal data.

Each embeds random values in common formats, or hard negatives such as dates and order numbers, in random filler text.
"""

import random
import string
from collections.abc import Iterator
from itertools import product

from tapemill.llm.pii_patterns import (
    Span,
    extract_digits,
    iban_remainder,
    is_card_number,
)

# Titles that precede a person's name, and street types that end a street name.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Madame", "Monsieur", "Sra")
STREETS = ("Street", "St", "Avenue", "Ave", "Road", "Rd", "Lane", "Drive", "Boulevard")
# Suffixes and prefixes of non-English street names.
STREET_SUFFIXES = tuple(
    "straße strasse str weg gasse platz allee straat laan gracht gatan vägen vej gade".split()
)
STREET_PREFIXES = tuple(
    "Rue rue Chemin Quai avenue boulevard Calle Avenida Paseo Plaza Via Viale Piazza Rua".split()
)
# Without a title, a known given name is needed to distinguish a person's name from other capitalised words.
GIVEN_NAMES = tuple(
    """Ahmed Alice Ali Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Charles Chloé Claire Daniel
    David Elena Elizabeth Emily Emma Émilie Fatima Francesco François George Giulia Giuseppe Hans Helen Isabel Ivan
    James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Karl Klaus Laura Linda Lisa Lucía
    Luis Manuel Marco Maria María Marie Mary Matthew Mehmet Michael Michel Miguel Mohammed Monika Nathalie Olga Olivia
    Patricia Paul Pedro Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William
    Wolfgang Yuki""".split()
)
# Prefixes of common cloud access keys and JSON Web Tokens.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ")

# Template placeholders: # digit, ^ hex digit, ? uppercase letter, * letter or digit, % number up to 255, ~ word,
# & capitalised word, § given name, ¶ street suffix, ¤ street prefix. The entity is delimited
# by < and >. Listing a template twice doubles its sampling weight.
_FORMATS = {
    "email": (
        *(
            "<~@~.com>",
            "<~.~@~.org>",
            "<~.##@~#.~.com>",
            "<~_~@~.~.net>",
            "mailto:<~##@~.de>",
        ),
        *("<~ at ~ dot com>", "<~ dot ~ at ~ dot org>", "<~ [at] ~ [dot] com>"),
        *("<~(at)~(dot)net>", "<~.~ [at] ~.com>", "<~(at)~.org>"),
    ),
    "ip": (
        *("<%.%.%.%>", "<%.%.%.%>", "<%.%.%.%>:####"),
        *("<^^^^:^^^:^^^^:^^:^^^^:^^^^:^^^:^^^^>", "<2001:^^^::^^^^:^^>"),
    ),
    "card": (
        *("<################>", "<################>"),
        *("<#### #### #### ####>", "<####-####-####-####>", "<3### ###### #####>"),
    ),
    "phone": (
        *("<+# (###) ###-####>", "<+## ## #### ####>", "<+###########>"),
        *(
            "<(###) ###-####>",
            "<###-###-####>",
            "<###.###.####>",
            "<1-###-###-####>",
            "<0# ## ## ## ##>",
        ),
        *(
            "tel: <0### #######>",
            "phone <##########>",
            "call <### ### ####>",
            "call <###-####>",
        ),
        *("ring <0## #### ####>", "phone: <0#### ######>", "Tel. <0##/########>"),
    ),
    "iban": (
        *("<DE00 #### #### #### #### ##>", "<DE00##################>"),
        *("<ES00 #### #### #### #### ####>", "<BE00 #### #### ####>"),
        *("<GB00 ???? #### #### #### ##>", "<NL00????##########>"),
        *("<FR00 #### #### #### #### #?## ###>", "<IT00 ?### #### #### #### #### ###>"),
    ),
    "ssn": ("<###-##-####>", "SSN <###-##-####>", "SSN: <#########>"),
    "secret": (
        *(
            f'token = "<{"^" * 40}>"',
            f'api_key = "<{"*" * 32}>"',
            f"secret: <{'^' * 32}>",
            f"TOKEN=<{'*' * 24}>",
        ),
        *(
            f"Bearer <{'*' * 36}>",
            "password: <~###>",
            f'password = "<{"*" * 12}>"',
            f'"key": "<{"^" * 64}>"',
        ),
        *(
            f"<ghp_{'*' * 36}>",
            f"<sk-{'*' * 40}>",
            f"<xoxb-{'#' * 12}-{'#' * 13}-{'*' * 24}>",
        ),
        *(
            "<AKIA????#???##??????>",
            f"<AIza{'*' * 35}>",
            f"<eyJ{'*' * 33}.eyJ{'*' * 50}.{'*' * 43}>",
        ),
        *(
            f"secret_access_key = <{'*' * 13}/{'*' * 7}/{'*' * 18}>",
            f"secret: <{'*' * 20}+{'*' * 19}>",
        ),
    ),
    "name": (
        *(
            f"{title}{period} <{name}>"
            for title, period, name in product(TITLES, ("", "."), ("&", "& &", "§ &"))
        ),
        *("my name is <& &>", "name is <&>", "name is <§>", "Dr. <§>") * 4,
        *("<§ &>", "<§ &>", "<§ &>", "<§ §>", "<§ § &>", "<§ ?. &>", "<§ &-&>") * 6,
    ),
    "address": (
        *(
            f"<{number} {name} {street}>"
            for street, number, name in product(
                STREETS, ("#", "%", "####"), ("&", "& &")
            )
        ),
        *(
            "<% § Street>",
            "<% § & Road>",
            "<% ¤ § &>",
            "<¤ § & %>",
            "<§-&-Straße %>",
            "<& Straße %>",
        )
        * 3,
        *(
            f"<{number} ¤ {name}>"
            for number, name in product(("#", "##", "%") * 2, ("&", "de &", "de la &"))
        ),
        *(
            f"<{name} {number}>"
            for number, name in product(
                ("#", "##", "%") * 2, ("&¶", "&¶", "&str.", "¤ &", "¤ de &")
            )
        ),
    ),
}
_HARD_NEGATIVE_FORMATS = (
    *(
        "20##-0#-1#",
        "1#/0#/19##",
        "2#.0#.20##",
        "20##-0#-2# 1#:3#:0#",
        "1#:2#:3#",
        "19##-20##",
        "19## 19## 20##",
    ),
    *(
        "% % % % %",
        "#######",
        "########",
        "order ##########",
        "invoice ####-######",
        "id #########",
    ),
    *(
        "ISBN 978-#-###-#####-#",
        "#.########",
        "######.##",
        "1 ### ### ###",
        "version #.##.#####",
        "17###########",
    ),
    *("################",) * 3,
    *("#### #### #### ####", "####-####-####-####"),
    *(
        f"commit {'^' * 40}",
        f"sha256 {'^' * 64}",
        "^" * 32,
        "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    ),
    *("~~20##", "the dot ~", "at the dot", "name is ~", "9##.%.3##.%"),
    *("& &", "& & &", "& & %"),
)
_COMMON_WORDS = (
    "a and at by de der for from in is la of on or the to und was with".split()
)
_SEPARATORS = [" "] * 14 + [
    ", ",
    ", ",
    ". ",
    ".\n",
    "\n",
    "; ",
    " | ",
    "! ",
    " - ",
    "* ",
]


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice("0123456789abcdef"),
        "?": lambda: rng.choice(string.ascii_uppercase),
        "*": lambda: rng.choice(string.ascii_letters + string.digits),
        "%": lambda: str(rng.randrange(256)),
        "~": lambda: _random_word(rng),
        "&": lambda: _random_word(rng).title(),
        "§": lambda: rng.choice(GIVEN_NAMES),
        "¶": lambda: rng.choice(STREET_SUFFIXES),
        "¤": lambda: rng.choice(STREET_PREFIXES),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_phrase(rng: random.Random, kind: str | None) -> tuple[str, str, str]:
    """Generate (prefix, value, suffix) for the given kind. Only card phrases pass card number validation."""
    template = rng.choice(_FORMATS.get(kind, _HARD_NEGATIVE_FORMATS))
    phrase = _fill_template(rng, template)
    while is_card_number(extract_digits(phrase)) != (kind == "card"):
        phrase = _fill_template(rng, template)
    if kind not in ("name", "address") and rng.random() < 0.1:
        phrase = phrase.upper()
    prefix, _, rest = phrase.partition("<")
    value, _, suffix = rest.partition(">")
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    return prefix, value, suffix


def _generate_filler(rng: random.Random) -> str:
    words = (
        rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _random_word(rng)
        for _ in range(rng.randrange(5))
    )
    return "".join(
        rng.choices((word, word.title(), word.upper()), (16, 3, 1))[0]
        + rng.choice(_SEPARATORS)
        for word in words
    )


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their labelled PII spans. About a third of the values are hard negatives."""
    rng = random.Random(seed)
    kinds = [
        *_FORMATS,
        "email",
        "phone",
        "secret",
        "secret",
        "name",
        "address",
        *[None] * 7,
    ]
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for kind in rng.choices(kinds, k=rng.choice((1, 1, 1, 2))):
            prefix, value, suffix = _generate_phrase(rng, kind)
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice(_SEPARATORS) + _generate_filler(rng)
        yield text.rstrip(), spans
