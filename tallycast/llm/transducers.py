"""Deobfuscate identifiers in text while tracking character offsets back to the original."""

import bisect
import functools
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import regex

# The start offset, end offset and replacement text of a span.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# ASCII characters mapped to their homoglyphs: Cyrillic and Greek letters, dashes and full stops.
_HOMOGLYPHS = {
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "k": "κ",
    "l": "ӏ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "u": "υ",
    "v": "ν",
    "x": "х",
    "y": "у",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "Υ",
    "Z": "Ζ",
    "-": "‐‑‒–−",
    ".": "。",
}
_HOMOGLYPH_TO_ASCII = {
    glyph: ascii_char for ascii_char, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# The names of the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_NAME_TO_DIGIT = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT_ALTERNATION = "|".join(_NAME_TO_DIGIT)
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|point|punkt|punto"

_SPECIAL_CHAR_PATTERN = regex.compile(r"[^\x00-\x9f\xb0-\xff]")
_DIGIT_NAME_PATTERN = re.compile(
    rf"\b(?:plus +(?=(?:{_DIGIT_ALTERNATION})\b|[0-9])|(?:{_DIGIT_ALTERNATION})\b)"
)
_NEXT_DIGIT_PATTERN = re.compile(
    rf" (?:{_DIGIT_ALTERNATION}|{_DOT_NAMES})\b|-(?:{_DIGIT_ALTERNATION})\b"
)
_BRACKETED_SEPARATOR_PATTERN = regex.compile(
    rf"[(\[{{<] ?(?:({_AT_NAMES}|@)|{_DOT_NAMES}|\.) ?[)\]}}>] ?"
)
_BARE_DOT_PATTERN = re.compile(rf" (?:{_DOT_NAMES}|\.) (?=[a-z0-9])")
_BARE_AT_PATTERN = re.compile(rf" (?:{_AT_NAMES}|@) (?=[a-z0-9])")
# Two-letter country-code TLDs and common generic TLDs.
_TOP_LEVEL_DOMAINS = "[a-z]{2}|app|biz|com|dev|edu|gov|info|int|mil|name|net|online|org|pro|shop|site|xyz"
# Maps each spelling of "@" to the spellings of "." in the same languages.
_DOT_NAMES_BY_AT_NAME = {
    "at": "dot|punkt",
    "arobase": "point",
    "arroba": "punto",
    "@": _DOT_NAMES,
}
_BRACKETED_DOT_PATTERN = rf" ?[(\[{{<] ?(?:{_DOT_NAMES}|\.) ?[)\]}}>] ?"
_SPELLED_DOMAIN_PATTERNS = {
    at_name: regex.compile(
        rf"(?!the )(?:[a-z0-9-]++(?:\.| (?:{dot_names}|\.) |{_BRACKETED_DOT_PATTERN}))+(?:{_TOP_LEVEL_DOMAINS})\M"
    )
    for at_name, dot_names in _DOT_NAMES_BY_AT_NAME.items()
}
# Treat a bare "at" as a preposition after a determiner and its noun, or after these common words.
_DETERMINERS = "a|an|her|his|its|my|our|that|the|their|this|your"
_COMMON_WORDS = (
    "are|available|be|found|her|here|him|hosted|is|it|located|look|looking|me|more|now|online"
    "|published|them|there|up|us|was|were|work|working|works|you"
)
_PROSE_LOOKBEHIND = regex.compile(
    rf"(?<=(?<!\S)(?:(?:{_DETERMINERS}) [a-z]{{1,30}}|{_COMMON_WORDS}))"
)
_LOCAL_PART_LOOKBEHIND = regex.compile(
    r"(?<=[a-z][0-9._+][a-z0-9._+-]{0,62}|@ )(?<!\.)"
)


@dataclass(frozen=True)
class Rewritten:
    """Text derived from a source by edits, with each edit's offsets in the source and result."""

    text: str
    source: "Rewritten | None" = None
    starts: tuple[int, ...] = ()
    edits: tuple[Edit, ...] = ()

    def through(self, transducer: Transducer) -> "Rewritten":
        """Apply a transducer's edits, which must be sorted and non-overlapping."""
        edits = tuple(transducer(self.text))
        if not edits:
            return self
        parts, starts, cursor, shift = [], [], 0, 0
        for start, end, replacement in edits:
            parts += self.text[cursor:start], replacement
            starts.append(start + shift)
            cursor = end
            shift = shift + len(replacement) - (end - start)
        return Rewritten(
            "".join(parts) + self.text[cursor:], self, tuple(starts), edits
        )

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span back to its offsets in the original, unedited text."""
        if self.source is None:
            return start, end
        return self.source.original_span(
            self._origin(start)[0], self._origin(end - 1)[1]
        )

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect.bisect_right(self.starts, position) - 1
        if edit_index < 0:
            return position, position + 1
        start, end, replacement = self.edits[edit_index]
        offset = position - self.starts[edit_index] - len(replacement)
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Fold homoglyphs, full-width forms and Unicode digits to ASCII; drop invisible characters."""
    for match in _SPECIAL_CHAR_PATTERN.finditer(text):
        if (normalised := _normalise_char(match[0])) != match[0]:
            yield *match.span(), normalised


def read_digit_names(text: str) -> Iterator[Edit]:
    """Rewrite ``four one 7`` as ``41 7``, and ``plus`` before a digit as ``+``.

    A digit name with no adjacent digit or digit name is treated as prose and left unchanged.
    """
    lowercased = _lower_preserving_length(text)
    previous_end = None
    for match in _DIGIT_NAME_PATTERN.finditer(lowercased):
        start, end = match.span()
        digit = _NAME_TO_DIGIT.get(match[0], "+")
        if (
            previous_end == start - 1
            and lowercased[previous_end] == " "
            and digit != "+"
        ):
            start = previous_end
        elif not (
            digit == "+"
            or _NEXT_DIGIT_PATTERN.match(lowercased, end)
            or _is_within_number(lowercased, match)
        ):
            continue
        previous_end = end
        yield start, end, digit


def read_bare_at(text: str) -> Iterator[Edit]:
    """``jo at example dot org`` to ``jo@example dot org``; ``look at example.org`` is prose."""
    lowercased = _lower_preserving_length(text)
    for match in _BARE_AT_PATTERN.finditer(lowercased):
        start, end = match.span()
        if domain := _SPELLED_DOMAIN_PATTERNS[match[0].strip()].match(lowercased, end):
            is_obfuscated = not regex.fullmatch(r"[a-z0-9.-]+", domain[0])
            looks_like_email = "@" in match[0] or _LOCAL_PART_LOOKBEHIND.match(
                lowercased, start
            )
            if looks_like_email or (
                is_obfuscated and not _PROSE_LOOKBEHIND.match(lowercased, start)
            ):
                yield start, end, "@"


def read_bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``[.]`` etc. and their surrounding spaces with the symbol."""
    previous_end = 0
    for match in _BRACKETED_SEPARATOR_PATTERN.finditer(_lower_preserving_length(text)):
        start, end = match.span()
        start -= start > previous_end and text[start - 1] == " "
        previous_end = end
        yield start, end, "@" if match[1] else "."


def read_bare_dots(text: str) -> Iterator[Edit]:
    """Rewrite ``example dot org`` as ``example.org``."""
    return (
        (*match.span(), ".")
        for match in _BARE_DOT_PATTERN.finditer(_lower_preserving_length(text))
    )


def deobfuscate(text: str) -> Rewritten:
    """Apply all transducers to the text in order."""
    steps = (
        fold_homoglyphs,
        read_bare_at,
        read_bracketed_signs,
        read_digit_names,
        read_bare_dots,
    )
    return functools.reduce(Rewritten.through, steps, Rewritten(text))


def _is_within_number(text: str, match: re.Match) -> bool:
    before = text[max(match.start() - 8, 0) : match.start()].rstrip(" .()-")
    after = text[match.end() : match.end() + 9].lstrip(" .()-")
    digit_tokens = (*"0123456789", *_NAME_TO_DIGIT)
    return before.endswith((*digit_tokens, "+", "plus", "dot")) or after.startswith(
        digit_tokens
    )


def _lower_preserving_length(text: str) -> str:
    """Lowercase without changing the length; only the dotted capital I would otherwise expand."""
    return text.replace("İ", "i").lower()


@functools.lru_cache(maxsize=1 << 16)
def _normalise_char(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalised = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalised if normalised.isascii() else character
