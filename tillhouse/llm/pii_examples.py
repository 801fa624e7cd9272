"""Training examples for the PII detector, for corpora without annotations.

Synthetic PII and hard negatives (non-PII lookalikes) are inserted into text sampled from the corpus. No generated value
is real.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import left, lit, xxhash64

from tillhouse.llm.corpus import sample_texts, sanitized_text
from tillhouse.llm.pii_spans import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    KINDS,
    EMAIL_TLDS,
    UNITS,
    Span,
    iban_remainder,
    luhn_sum,
)

MAX_EXAMPLES = 8000

_CONTEXT_CHARACTERS = 200

# In the templates below, each of these placeholders expands to one random character, ~ to a word and ` to a TLD.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "§": "23456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_PII_FORMATS = {
    "email": (
        "~.~@~.`",
        "~##@~#.~.`",
        "~ [at] ~ [dot] `",
        "~(at)~(dot)`",
        "~.## at ~# dot ~ dot `",
        "~ dot ~ at ~ dot `",
        "~.~[at]~.`",
        "~ AT ~ DOT `",
        "~ @ ~.`",
        "~.## (at) ~#.~.`",
        "~ at ~ dot `",
    ),
    "ip": (
        "1##.##.#.1##",
        "§#.1##.§#.#",
        "21#.§#.1##.§#",
        "2001:%%%:%%%%::%%%",
        "2%%%:%%%%:%%%%:%:%%%%:%%%:%%%%:%%%%",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "5###.####.####.####",
    ),
    "phone": (
        "+1 (§##) §##-####",
        "(§##) §##-####",
        "§##-§##-####",
        "§##.§##.####",
        "1-8##-§##-####",
        "+§# §# #### ####",
        "+§##########",
        "0§ ## ## ## ##",
        "0§## #######",
        "0§#/########",
        "00§# §## ######",
        "0§# #### ####",
    ),
    "national_id": ("§##-§#-§###", "1##-#§-###§"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "FR00 #### #### #### #### #### ###",
        "ES00" + "#" * 20,
    ),
    "secret": (
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "*" * 10,
        "*" * 24,
        "*" * 40,
        "~##!",
        "~_*****",
    ),
}
_KEY_FORMATS = ("^" * 16, "*" * 24, "*" * 36)
_NON_PII_FORMATS = (
    "20##-0§-1#",
    "1#.0§.19##",
    "0§/1#/20##",
    "20##-0§-2# 1#:3#:4#",
    "19##-20##",
    "§ ### ###",
    "§## ### ###",
    "§.###.###.###",
    "§#####.##",
    "§.########",
    "978-#-###-#####-#",
    "#.##.#",
    "§#.#.§####.###",
    "§# §# # §## §# §#",
    "19## 19## 20## 20##",
    "§########",
    "1#########",
    "§############",
    "§###############",
    "%" * 40,
    "%" * 32,
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~: ~",
    "~=~",
    '~ = "~"',
    "~: ~-~",
    "https://~.`/~/####",
    "~ at ~.~",
    "~_~_##_~",
    "~/~/~#/~",
    "~::~",
    "1#:3#:4#",
    "AB## #### #### ####",
    "~-~-20##-~",
    "§##-###",
)
_CUE_SEPARATORS = (" ", ": ", "=", ' = "', " is ", " no. ")


class TrainingExample(NamedTuple):
    """A text labelled with all of its PII spans."""

    text: str
    spans: Sequence[Span]


def sample_annotated_examples(
    annotated: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[TrainingExample]:
    """Sample by hash up to `max_examples` rows of `text` and `spans`, an array of `(kind, start, end)`."""
    rows = _sample_rows(annotated.select(sanitized_text(), "spans"), max_examples)
    return [
        TrainingExample(
            text, [Span(span.kind, span.start, span.end) for span in spans or ()]
        )
        for text, spans in rows
    ]


def generate_synthetic_examples(
    docs: DataFrame, count: int = MAX_EXAMPLES
) -> list[TrainingExample]:
    """Generate `count` examples with context from at most `count` documents. Deterministic for a given corpus."""
    snippets = docs.select(left("text", lit(_CONTEXT_CHARACTERS)).alias("text")).select(
        sanitized_text()
    )
    contexts = [
        re.findall(r"[^\W\d_]+[,.]?", text) for (text,) in _sample_rows(snippets, count)
    ]
    contexts, rng = [words for words in contexts if words] or [["text"]], random.Random(
        0
    )
    return [_generate_example(contexts[i % len(contexts)], rng) for i in range(count)]


def _sample_rows(df: DataFrame, count: int) -> list[Row]:
    return sample_texts(df, count).orderBy(xxhash64("text"), *df.columns).take(count)


def _generate_example(words: list[str], rng: random.Random) -> TrainingExample:
    """Generate an example with one or two consecutive values and a few context words on either side."""
    text = "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(5)))
    spans = []
    for _ in range(rng.choice((1, 1, 1, 2))):
        if rng.random() < 0.5:
            kind = rng.choice([*KINDS, "phone", "secret"])
            cue, value = _generate_pii_value(kind, rng)
            spans.append(Span(kind, len(text + cue), len(text + cue + value)))
        else:
            cue, value = _generate_non_pii_value(words, rng)
        text += (
            cue
            + value
            + '"' * cue.endswith('"')
            + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
        )
    return TrainingExample(
        text + " ".join(rng.choices(words, k=rng.randrange(5))), spans
    )


def _generate_pii_value(kind: str, rng: random.Random) -> tuple[str, str]:
    """Return a context cue (keyword and separator, or an empty string) and a synthetic PII value of the given kind."""
    value = _fill_template(rng.choice(_PII_FORMATS[kind]), rng)
    has_cue = rng.random() < 0.4
    if kind == "card":
        value = value[:-1] + str(-luhn_sum(re.sub(r"\D", "", value[:-1]) + "0") % 10)
    elif kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    elif kind == "secret" and rng.random() < 0.3:
        value = rng.choice(KEY_PREFIXES) + _fill_template(rng.choice(_KEY_FORMATS), rng)
    elif kind == "secret":
        has_cue = True
    elif kind in ("phone", "national_id") and has_cue and rng.random() < 0.3:
        value = re.sub(r"\D", "", value)
    return (
        rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(_CUE_SEPARATORS)
        if has_cue
        else ""
    ), value


def _generate_non_pii_value(words: list[str], rng: random.Random) -> tuple[str, str]:
    cue = (
        rng.choice(NON_PII_KEYWORDS) + rng.choice(_CUE_SEPARATORS)
        if rng.random() < 0.3
        else ""
    )
    if rng.random() < 0.1:
        return cue, "".join(rng.choices(words, k=4)).upper()
    formats = (
        _PII_FORMATS["phone"][2:4] if cue and rng.random() < 0.2 else _NON_PII_FORMATS
    )
    return cue, _fill_template(rng.choice(formats), rng) + (
        f" {rng.choice(UNITS)}" if rng.random() < 0.2 else ""
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
        return rng.choice(
            EMAIL_TLDS if char == "`" else _PLACEHOLDER_ALPHABETS.get(char, char)
        )

    return "".join(map(expand_placeholder, template))
