"""Locate and read tokenizer files. The ``tokenizers`` library is imported lazily by the operators that need it."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path


def get_tokenizer_path(file_name: str) -> Path:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / file_name


def read_byte_level_config(path: str | os.PathLike[str]) -> dict:
    """Load a ``tokenizers`` JSON config and validate that it describes plain byte-level BPE."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix, suffix or spaced added token"
        )
    return config


def parse_merge_pairs(model: dict) -> list[tuple[str, str]]:
    """Return a model's merge pairs in rank order. Older files store each pair as a space-separated string."""
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]


def make_byte_level_pre_tokenizer() -> (
    Callable[[str], list[tuple[str, tuple[int, int]]]]
):
    """Return a function that splits text into words (one symbol per byte) with offsets. Merges never span words."""
    from tokenizers.pre_tokenizers import ByteLevel

    return ByteLevel(add_prefix_space=False).pre_tokenize_str
