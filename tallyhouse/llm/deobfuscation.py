"""Text deobfuscation, with offset mapping back to the original text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

# The digits from zero to nine in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_WORDS = {
    word: str(n) for names in _DIGIT_NAMES for n, word in enumerate(names.split())
}

# Cyrillic letters, Greek letters and punctuation, paired with their ASCII lookalikes.
_HOMOGLYPHS = (
    ("аеорсухіјѕԁАВЕКМНОРСТХІЈЅ", "aeopcyxijsdABEKMHOPCTXIJS"),
    ("αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopuABEZHIKMNOPTYX"),
    ("‐‑‒–—−。", "------."),
)
_MAX_CODE_POINT = 0x1FFFF

# Words for "@" and "." in German, French and Spanish.
_FOREIGN_AT = "klammeraffe|arobase|arroba"
_FOREIGN_DOT = "punkt|point|punto"

# Common top-level domains, and determiners that mark "at ... dot" as ordinary English.
_TLDS = "app|biz|com|de|dev|edu|es|eu|fr|gov|info|int|mil|name|net|online|org|xyz"
_DETERMINERS = "a|an|any|each|every|some|that|the|this"

# HTML character references, and the percent-encodings of "@", "+" and ".".
_ESCAPE = "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);|%(?:40|2b|2e)"
_DIGIT = f"(?:{'|'.join(DIGIT_WORDS)})"
_SPELLED_DIGIT = (
    rf"\b(?:({_DIGIT})\b(?:[ -](?={_DIGIT}\b))?|plus ?(?=[0-9]|{_DIGIT}\b))"
)


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{word}) ?[\])}}>] {{0,3}}"


def _bare_pattern(word: str) -> str:
    return f"(?: {{1,3}}|_)(?:{word})(?: {{1,3}}|_)"


_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_BRACKETED_DOT = _bracketed_pattern(rf"dot|\.|{_FOREIGN_DOT}")
_BARE_DOT = _bare_pattern("dot")
_AMBIGUOUS_DOT = _bare_pattern(rf"\.|{_FOREIGN_DOT}") + rf"(?=(?:{_TLDS})\b)"
_DOT = f"(?:{_BRACKETED_DOT}|{_BARE_DOT}|{_AMBIGUOUS_DOT})"

# A bare "at" is a common word, so match it only before a domain with an obfuscated dot. If that dot
# is also a bare word, the domain must end in a plausible TLD.
_OBFUSCATED_DOMAIN = (
    rf"(?!(?:{_DETERMINERS}){_BARE_DOT}){_DOMAIN_LABEL}(?:(?:\.|{_BARE_DOT}){_DOMAIN_LABEL}){{0,4}}"
    rf"(?:{_BRACKETED_DOT}|{_BARE_DOT}(?:{_DOMAIN_LABEL}\.){{0,3}}(?:{_TLDS}|[a-z]{{2}})\b)"
)
_AT = "|".join(
    [
        _bracketed_pattern(f"at|@|{_FOREIGN_AT}"),
        _bare_pattern("at") + f"(?={_OBFUSCATED_DOMAIN})",
        _bare_pattern(f"@|{_FOREIGN_AT}")
        + rf"(?=(?=[a-z]){_DOMAIN_LABEL}(?:\.[a-z]|{_DOT}))",
    ]
)

# The lookahead lets the search skip most characters without trying each alternative.
_AT_OR_DOT = rf"(?=[ _\[({{<])(?:({_AT})|{_DOT})"

# RE2 pattern that matches any obfuscated identifier with no literal digit or at sign.
OBFUSCATION_PREFILTER = (
    rf"[^\x00-\x7F\xC0-\xFF]|(?i:[\[({{<] ?(?:at|\.|{_FOREIGN_DOT})|&(?:commat|period);"
    rf"|(?:\b|_)(?:dot|{_FOREIGN_AT}|{_DIGIT})(?:\b|_))"
)


class Edit(NamedTuple):
    """An output span and the input span that it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


def _replace_with_edits(
    text: str, pattern: re.Pattern, replacement: Callable[[re.Match], str]
) -> tuple[str, list[Edit]]:
    edits, offset = [], 0

    def replace(match: re.Match) -> str:
        nonlocal offset
        new_text, (start, end) = replacement(match), match.span()
        edits.append(Edit(start + offset, start + offset + len(new_text), start, end))
        offset += len(new_text) - (end - start)
        return new_text

    return pattern.sub(replace, text), edits


def _source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits made by each normalisation step."""

    text: str
    steps: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span back to its offsets in the original text."""
        for edits in reversed(self.steps):
            start = _source_span(start, edits)[0]
            end = _source_span(end - 1, edits)[1]
        return start, end


def _build_ascii_map() -> dict[str, str]:
    """Map Unicode variants and homoglyphs to ASCII, and invisible characters to an empty string."""
    ascii_map = {}
    for character in map(chr, range(128, _MAX_CODE_POINT + 1)):
        if unicodedata.category(character) == "Cf":
            ascii_map[character] = ""
        elif character.isdecimal():
            ascii_map[character] = str(unicodedata.decimal(character))
        elif (normalised := unicodedata.normalize("NFKC", character)).isascii():
            ascii_map[character] = normalised
    for homoglyphs, normalised in _HOMOGLYPHS:
        ascii_map.update(zip(homoglyphs, normalised, strict=True))
    return ascii_map


class Deobfuscator:
    """Normalises homoglyphs and escapes, then spelled digits, then obfuscated at signs and dots."""

    def __init__(self):
        ascii_map = _build_ascii_map()
        self._same_length = {
            ord(old): new for old, new in ascii_map.items() if len(new) == 1
        }
        length_changing = {old: new for old, new in ascii_map.items() if len(new) != 1}
        self._transducers = (
            (
                re.compile(f"[{''.join(length_changing)}]"),
                lambda match: length_changing[match[0]],
            ),
            (
                re.compile(_ESCAPE, re.IGNORECASE),
                lambda match: html.unescape(unquote(match[0])),
            ),
            (re.compile(_SPELLED_DIGIT, re.IGNORECASE), self._digit),
            (
                re.compile(_AT_OR_DOT, re.IGNORECASE),
                lambda match: "@" if match[1] else ".",
            ),
        )

    @staticmethod
    def _digit(match: re.Match) -> str:
        return DIGIT_WORDS.get(match[1].lower(), match[0]) if match[1] else "+"

    def __call__(self, text: str) -> NormalisedText:
        text = text.translate(self._same_length)
        steps = []
        for pattern, replacement in self._transducers:
            text, edits = _replace_with_edits(text, pattern, replacement)
            steps.append(edits)
        return NormalisedText(text, steps)
