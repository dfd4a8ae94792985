"""Generate synthetic training examples for an unlabelled corpus.

Synthetic PII and hard negatives, such as dates and prices, are inserted between words from the
corpus so that the model trains on the kind of context it will see at inference time. All values
are fictitious or randomly generated.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from salescast.llm.pii.patterns import Span, luhn_remainder
from salescast.llm.pii.segments import ANCHOR

# Template syntax: # is a digit, ^ is an uppercase letter, and {name} is a placeholder filled in by
# _generate_placeholder_value.
_PII_TEMPLATES = {
    "email": (
        "{user}@{host}.{tld}",
        "{user}@{host}.{word}.{tld}",
        "{user} @ {word}.{tld}",
        "{user} [at] {word} [dot] {tld}",
        "{user} [at] {word}.{tld}",
        "{user}(at){word}.{tld}",
        "{user} (at) {word} (dot) {tld}",
    ),
    "ip": ("{byte}.{byte}.{byte}.{byte}", "2001:db8::{hex4}", ":".join(["{hex4}"] * 8)),
    "card": ("{card16}", "{card4x4}", "{card15}"),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "person": ("{title} {Word}", "{title} {Word} {Word}", "{title} {Word} ^. {Word}"),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
    "ssn": ("###-##-####",),
    "iban": (
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^" + "#" * 20,
    ),
    "secret": ("{hex32}", "{hex40}", "{key}"),
}
_NON_PII_TEMPLATES = (
    *(
        "{number}",
        "####",
        "#.##",
        "$##.##",
        "##%",
        "#,###,###",
        "##:##",
        "{number} {Word}",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "(####)",
        "[{number}]",
        "##-##",
    ),
    *(
        "Version #.#",
        "version #",
        "v#.#.#",
        "#.##.#",
        "^^ ^^-^^ #.#",
        "^^^-#.#",
        "^^^ ####",
    ),
    *(
        "{miscount}",
        "{miscount}",
        "#########",
        "ISBN ###-#-##-######-#",
        "{byte}.9##.{byte}.4##",
    ),
    *(
        "commit {hex40}",
        "checksum {hex32}",
        "{hex40}",
        "@{word}",
        "{word}#",
        "{Word} {number}",
    ),
    *(
        "# # # # # #",
        "## ### # ##",
        "(c) #### {Word} {Word}",
        "https://{host}.{tld}/{number}",
    ),
)
_SECRET_NAMES = ("token", "secret", "password", "key", "api_key")
_CHOICES = {
    "tld": ("com", "org", "net", "de", "fr", "es", "io"),
    "title": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Herr",
        "Frau",
        "Mme",
        "Sr.",
        "Sra.",
    ),
    "street": ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard"),
    "user": ("{word}", "{word}.{word}", "{word}.##", "{word}##", "{word}_{word}"),
    "host": ("{word}", "{word}#", "{word}-{word}"),
    "number": ("#", "##", "###", "####"),
}

_PLACEHOLDER = re.compile(r"[#^]|\{(\w+)\}")
_ANCHORS = re.compile(ANCHOR, re.ASCII)


def _generate_card_number(rng: Random, length: int, error: int = 0) -> str:
    payload = "".join(rng.choices(string.digits, k=length - 1))
    return f"{payload}{(error - luhn_remainder(payload + '0')) % 10}"


def _generate_placeholder_value(rng: Random, name: str) -> str:
    if name in _CHOICES:
        return _fill_template(rng, rng.choice(_CHOICES[name]))
    match name:
        case "#" | "^":
            return rng.choice(string.digits if name == "#" else string.ascii_uppercase)
        case "word" | "Word":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
            return word.title() if name == "Word" else word
        case "byte":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        case "hex4" | "hex32" | "hex40":
            return "".join(rng.choices("0123456789abcdef", k=int(name[3:])))
        case "key":
            suffix = rng.choices(
                string.ascii_letters + string.digits, k=rng.randint(19, 47)
            )
            return _generate_placeholder_value(rng, "#") + "".join(suffix)
        case "card15" | "card16":
            return _generate_card_number(rng, int(name[4:]))
        case "card4x4":
            return rng.choice(" -.").join(
                re.findall("....", _generate_card_number(rng, 16))
            )
        case "miscount":
            groups = re.findall(
                "....", _generate_card_number(rng, 16, error=rng.randint(1, 9))
            )
            return rng.choice(("", "", " ", "-")).join(groups)
    raise KeyError(name)


def _fill_template(rng: Random, template: str) -> str:
    return _PLACEHOLDER.sub(
        lambda match: _generate_placeholder_value(rng, match[1] or match[0]), template
    )


def _generate_example(rng: Random, words: Sequence[str]) -> tuple[str, list[Span]]:
    def sample_context(max_words: int) -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(0, max_words)])

    text, spans = sample_context(6), []
    for _ in range(rng.randint(1, 2)):
        kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.6 else None
        value = _fill_template(
            rng, rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES))
        )
        prefix = " "
        suffix = rng.choice(("", "", "", ".", ","))
        if kind == "secret":
            suffix = rng.choice(("", '"', "'"))
            prefix += (
                rng.choice(_SECRET_NAMES) + rng.choice((" = ", "=", ": ")) + suffix
            )
        elif rng.random() < 0.15:
            prefix, suffix = rng.choice(
                ((": ", ""), (" (", ")"), (' "', '"'), (" <", ">"))
            )
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} {sample_context(4)}"
    return text, spans


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short texts with labelled PII spans.

    Background words that contain an anchor are excluded because they may be unlabelled PII. If
    there is no background text, the context consists only of random words.
    """
    rng = Random(seed)
    words = [word for text in background_texts for word in text.split()]
    words = [word for word in words if not _ANCHORS.search(word + " ")]
    words += [
        _generate_placeholder_value(rng, rng.choice(("word", "word", "word", "Word")))
        for _ in range(200)
    ]
    return [_generate_example(rng, words) for _ in range(count)]
