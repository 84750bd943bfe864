"""How byte-level BPE vocabularies cut a text into pieces before merging."""

from __future__ import annotations

import functools
import re
import unicodedata

import regex

#: The split pattern published with the vocabularies; merges never cross its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same cuts for texts without characters above U+024F, spelt out for the standard library's faster module.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_LATIN = re.compile(
    f" ?[{_LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")


def _spans(points: list[int]) -> str:
    spans: list[list[int]] = []
    for p in points:
        if spans and p == spans[-1][1] + 1:
            spans[-1][1] = p
        else:
            spans.append([p, p])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


@functools.cache
def _only_here() -> tuple[str, str]:
    """Letters and numbers that the regex module knows and the tokenizer libraries, with older Unicode tables, don't."""
    import tiktoken

    out = []
    for kind in (r"\p{L}", r"\p{N}"):
        known = regex.compile(kind)
        library = tiktoken.Encoding("probe", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        recent = (i for i in range(0x110000) if unicodedata.category(chr(i)) == "Cn" and known.match(chr(i)))
        out.append(_spans([i for i in recent if not library.encode_ordinary(chr(i))]))
    return out[0], out[1]


@functools.cache
def _patterns() -> tuple[regex.Pattern, regex.Pattern | None, regex.Pattern | None]:
    letters, numbers = _only_here()
    if not letters + numbers:
        return regex.compile(PATTERN), None, None
    exact = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"(?:[^\\s\\p{{L}}\\p{{N}}]|[{letters}{numbers}])")
    exact = exact.replace(r" ?\p{L}+", f" ?(?:(?![{letters or numbers}])\\p{{L}})+").replace(r" ?\p{N}+", f" ?(?:(?![{numbers or letters}])\\p{{N}})+")
    return regex.compile(PATTERN), regex.compile(f"[{letters}{numbers}]"), regex.compile(exact)


def split(text: str) -> list[str]:
    """The pieces of ``text``, as the tokenizer libraries cut it; together they are the text."""
    if text.isascii() or not _BEYOND_LATIN.search(text):
        return _LATIN.findall(text)
    plain, recent, exact = _patterns()
    if recent is not None and recent.search(text):
        return exact.findall(text)
    return plain.findall(text)
