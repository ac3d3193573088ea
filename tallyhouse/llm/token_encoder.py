"""Batch text encoding with a Hugging Face ``tokenizers`` file."""

import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import ID_LISTS, encode_distinct, split_words

# Pipeline of a lowercasing word tokenizer. It drops whitespace and always splits letters from
# punctuation, so each word, and each word's letters and punctuation, can be encoded independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = f"^(?P<letters>{_LETTER}+)(?P<marks>[!-&(-/:;?]*)$"


def supports_word_caching(tokenizer_json: str) -> bool:
    """Return whether ``TokenEncoder`` can safely reuse a word's token IDs with this tokenizer."""
    config = json.loads(tokenizer_json)
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


class TokenEncoder:
    """Produces the IDs of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    With ``by_word``, each distinct word in a batch is encoded once, and words of only Latin-1
    letters are passed directly to the tokenizer's model. This is about 10x faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return encode_distinct(split_words(texts), self._encode_words)
        return pa.array(
            [self._encode_text(text) for text in texts.to_pylist()], ID_LISTS
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        separated = pc.binary_join_element_wise(
            pc.utf8_lower(letters), punctuation, " "
        )
        return encode_distinct(
            split_words(pc.coalesce(separated, words)), self._encode_parts
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        alphabet = re.findall(_LETTER, "".join(map(chr, range(256))))
        byte_level_map = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in alphabet
        }

        def encode(part: str, is_alpha: bool) -> list[int]:
            if not is_alpha:
                return self._encode_text(part)
            return [
                token.id
                for token in tokenize(
                    part if part.isascii() else part.translate(byte_level_map)
                )
            ]

        alpha_mask = pc.match_substring_regex(parts, f"^{_LETTER}+$")
        encoded = map(encode, parts.to_numpy(False), alpha_mask.to_numpy(False))
        return pa.array(encoded, ID_LISTS, size=len(parts))
