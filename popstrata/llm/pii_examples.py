"""Generate labelled examples for the tagger by inserting synthetic PII into ordinary text.

Real PII is unlabelled and should not be retained for training. These examples cover the phrases
that introduce a name, an account or a secret, repeat mentions without such a phrase, and hard
negatives that only resemble PII. All values are randomly generated.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from popstrata.llm.pii_patterns import Span

# English, German, French and Spanish templates that introduce each kind of entity.
_ENTITY_TEMPLATES = {
    "person": (
        "Mr. {}|Mr {}|Mrs. {}|Mrs {}|Ms. {}|Dr. {}|Prof. {}|Dear {},|my name is {}|Name: {}"
        "|written by {}|signed by {}|Author: {}|Contact: {}|Regards, {}|Sincerely, {}"
        "|Herr {}|Frau {}|mein Name ist {}|Monsieur {}|Madame {}|je m'appelle {}"
        "|Señor {}|Señora {}|me llamo {}"
    ).split("|"),
    "account": (
        "username: {}|username={}|user: {}|user={}|login: {}|account: {}|follow @{}|by @{}"
        "|Benutzername: {}|utilisateur: {}|usuario: {}"
    ).split("|"),
    "secret": (
        'password={}|password: {}|password = "{}"|passwd={}|pwd={}|token={}|token: {}|token = "{}"'
        '|secret={}|secret: {}|secret = "{}"|api_key={}|api_key: {}|api_key = "{}"|Bearer {}'
        "|Passwort: {}|mot de passe: {}|contraseña: {}"
    ).split("|"),
}
# Templates in which the same values are not PII.
_NEGATIVE_TEMPLATES = {
    "person": (
        "{}|{},|. {}|, {}|, {},|the {}|in {}|by {}|by {}.|is {}|ist {}|under the {} License|New {}"
        "|Note: {}|Title: {}"
    ).split("|"),
    "account": "type: {}|status: {}|mode={}|note: {}|format: {}|{}".split("|"),
    "secret": 'commit {}|sha256: {}|id={}|checksum = "{}"|version {}|order {}|color: {}'.split(
        "|"
    ),
}
# Well-known access key formats, as (prefix, suffix alphabet, suffix length).
_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", string.ascii_letters + string.digits, 35),
    ("ghp_", string.ascii_letters + string.digits, 36),
)
# Words and phrases that may be or introduce real PII. They are stripped from passages, because
# leaving them in unlabelled would add false negatives to the training data.
_SUSPECT_WORD_PATTERN = re.compile(
    "|".join(["[@=]", *(prefix for prefix, _, _ in _KEY_FORMATS)])
)
_SUSPECT_PHRASE_PATTERN = re.compile(
    "|".join(
        rf"\b{re.escape(template.split('{}')[0])}\S*"
        for template in chain(*_ENTITY_TEMPLATES.values())
    ),
    re.IGNORECASE,
)


class Example(NamedTuple):
    """A training text and all the PII spans the tagger should detect in it."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, cycling through ``passages`` for background text."""
    rng = random.Random(seed)
    examples = []
    for i in range(count):
        passage = _SUSPECT_PHRASE_PATTERN.sub(
            "", passages[i % len(passages)] if passages else ""
        )
        words = [
            word
            for word in passage.split(" ")
            if word and not _SUSPECT_WORD_PATTERN.search(word)
        ]
        words += [_random_syllables(rng) for _ in range(20 - len(words))]
        parts = [Example(word, []) for word in words]
        for _ in range(rng.randint(0, 3)):
            for phrase in _random_phrases(rng):
                parts.insert(rng.randint(0, len(parts)), phrase)
        examples.append(_concat_examples(parts))
    return examples


def _random_phrases(rng: random.Random) -> list[Example]:
    """Generate a phrase that introduces a random value, plus any repeat mentions of it."""
    kind = rng.choice(["person", "person", "account", "secret", "secret"])
    if kind == "secret" and rng.random() < 0.2:
        prefix, alphabet, length = rng.choice(_KEY_FORMATS)
        return [
            _fill_template(
                "{}", prefix + "".join(rng.choices(alphabet, k=length)), kind
            )
        ]
    value = _random_value(kind, rng)
    is_negative = rng.random() < 0.35
    label, templates = (
        (None, _NEGATIVE_TEMPLATES) if is_negative else (kind, _ENTITY_TEMPLATES)
    )
    phrases = [_fill_template(rng.choice(templates[kind]), value, label)]
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
        mention = rng.choice([value, *value.split()])
        if kind == "person" and rng.random() < 0.15:
            mention = mention.upper()
        phrases.append(
            _fill_template(
                rng.choice(["{}", "{}", "{},", "{}.", ". {}"]), mention, label
            )
        )
    if rng.random() < 0.3:
        phrases.append(_fill_template("{}", _random_untagged_value(rng), None))
    return phrases


def _random_value(kind: str, rng: random.Random) -> str:
    if kind == "person":
        return " ".join(
            _random_syllables(rng).title() for _ in range(rng.choice([1, 2, 2, 3]))
        )
    pseudoword = _random_syllables(rng) + rng.choice(["", str(rng.randint(1, 9999))])
    if kind == "account" or rng.random() < 0.3:
        return pseudoword
    alphabet = rng.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    return "".join(rng.choices(alphabet, k=rng.randint(8, 48)))


def _random_untagged_value(rng: random.Random) -> str:
    """Generate a number or address that the tagger should leave to regex detection."""
    templates = "#.#|#|#.#.#.#|+# (#) #-#|######|{0}.#@{1}#.example.com|{0}@{1}.org|https://{0}.org/{1}"
    template = rng.choice(templates.split("|")).format(
        _random_syllables(rng), _random_syllables(rng)
    )
    return re.sub("#", lambda _: str(rng.randint(0, 255)), template)


def _random_syllables(rng: random.Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiou") for _ in range(6)
    )
    return "".join(syllables)[: rng.randint(3, 12)]


def _fill_template(template: str, value: str, kind: str | None) -> Example:
    start = template.index("{}")
    return Example(
        template.format(value), [Span(kind, start, start + len(value))] if kind else []
    )


def _concat_examples(parts: Sequence[Example]) -> Example:
    text, spans = "", []
    for part in parts:
        text += " " if text and not part.text.startswith((". ", ", ")) else ""
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in part.spans
        ]
        text += part.text
    return Example(text, spans)
