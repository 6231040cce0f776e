"""Synthetic text generators and edge-case inputs that every operator must handle."""

import random

DOCUMENTS = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni ma mo ra ri".split(),
    "bb": "sch ung ber heit lich ver pf zw ü ö".split(),
    "cc": "же ны ско про ва ли ще дом ру".split(),
}

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "?!",
    "x",
    "\x00",
    "a \x00 b\x00",
    "It's  we'll   'RE\n\n\n1234 5,6",
    "ΣΊΣΥΦΟΣ İstanbul STRAẞE ǅ é ́",
    "a  b  c　  d\u0085 \x1c e",
    "日本語の文章、です。 \U0001f469‍\U0001f4bb ࢏՘",
    "end\n\n<|endoftext|> <|startoftext|><|endoftext|>x <|endof text|>",
]


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace, insert or delete words at ``num_edits`` distinct random positions in the text."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        new_word = f"new{rng.randrange(10**9)}"
        tokens[index] = rng.choice([new_word, f"{tokens[index]} {new_word}", ""])
    return " ".join(filter(None, tokens))
