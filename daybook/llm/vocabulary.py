"""The vocabulary and merges of a byte-level BPE tokenizer, read from its JSON file."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from daybook.llm.merges import Merges
from daybook.llm.ragged import Ragged


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's id-to-bytes and byte-to-id mappings, merge rules and special tokens."""

    tokens: Ragged
    byte_ids: np.ndarray
    merges: Merges
    specials: Mapping[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a Hugging Face ``tokenizers`` file, rejecting anything but plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        special_tokens = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: content for content, token_id in special_tokens.items()
        }
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        merge_pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        return cls(
            Ragged.of_bytes(
                pa.array([id_to_bytes.get(n) for n in range(max(id_to_bytes) + 1)])
            ),
            np.array([token_to_id[char] for char in byte_to_char], np.int32),
            Merges.of(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in merge_pairs
                ]
            ),
            special_tokens,
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its tokenizer character: itself if visible, else one from U+0100 up."""
    fallback_code_points = iter(range(0x100, 0x200))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            added[flag]
            for added in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
