"""Comment tokenizer, written as Spark column expressions.

A comment body becomes a list of tokens in nine ordered steps, and the token list
is rendered as four strings (parsed text, unigrams, bigrams, trigrams) plus a bag
of terms for the classifiers. The strings are made by built-in expressions. Steps 1-3 are
compiled to code; the list functions after them are interpreted. The bag of terms is made from
Arrow batches of texts that have been through steps 1-3, with the same rules.

1. ``normalize_breaks``   literal backslash-n becomes a space
2. ``strip_links``        http(s) links and square brackets are removed
3. ``normalize_mentions`` the first slash of the text goes if it holds a mention
4. ``split_words``        split on U+0020, drop empty pieces
5. ``detach_punctuation`` a word's first run of boundary characters becomes tokens
6. ``fold_tokens``        lower-case, delete symbols, drop empty tokens
7. ``ngram_arrays``       word tokens, and pairs and triples that hold no boundary
8. ``render``             every item followed by one space
9. ``terms_of_texts``     the items of all four lists, split on any white space
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the characters for which Python's str.isspace is true,
# spelled out so that Java's regex engine matches exactly these characters.
WHITESPACE_CHARS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = f"[{WHITESPACE_CHARS}]"
# The same without U+0020.
OTHER_WHITESPACE = WHITESPACE.replace(r"\x{1C}-\x{20}", r"\x{1C}-\x{1F}")
NON_WHITESPACE = f"[^{WHITESPACE_CHARS}]"
# The same 29 characters as a plain string, for character-by-character mapping.
WHITESPACE_LIST = "".join(chr(c) for c in [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

# Boundary characters: sentence punctuation that n-grams never span.
BOUNDARY_CHARS = "!?;:.,"
BOUNDARY_CLASS = "[!?;:.,]"

# Symbols deleted from every token after lower-casing (21 characters).
DELETED_SYMBOLS = "#$%&*+<=>@^`~\"\\()[]{}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_whitespace_to_space(text: Column | str) -> Column:
    """Every Unicode white-space character becomes one space."""
    return F.translate(_col(text), WHITESPACE_LIST, " " * len(WHITESPACE_LIST))


def normalize_breaks(text: Column | str) -> Column:
    """Turn the two characters backslash-n into a space.

    A first pass swallows the neighbours when both are white space or ``+``;
    a second pass replaces the remaining ones. Real newlines stay.
    """
    c = _col(text)
    t = F.regexp_replace(c, f"[{WHITESPACE_CHARS}+]\\\\n[{WHITESPACE_CHARS}+]", " ")
    # Few texts hold one, and a plain search takes far less time than the expressions.
    return F.when(c.contains("\\n"), F.regexp_replace(t, r"\\n", " ")).otherwise(c)


def strip_links(text: Column | str) -> Column:
    """Remove http(s) links and square brackets; markdown link text survives.

    ``(http://...).`` becomes ``.``; bare links are deleted up to the next white
    space; then every ``[`` and ``]`` is deleted. Case-sensitive.
    """
    c = t = _col(text)
    for scheme in ("http", "https"):
        t = F.regexp_replace(t, f"\\({scheme}://{NON_WHITESPACE}+\\)\\.", ".")
    for scheme in ("http", "https"):
        t = F.regexp_replace(t, f"{scheme}://{NON_WHITESPACE}+", "")
    return F.translate(F.when(c.contains("://"), t).otherwise(c), "[]", "")


def normalize_mentions(text: Column | str) -> Column:
    """Delete the first slash of the text when it holds a ``/r/``-style mention.

    The mention test is a slash, one of ``r``, ``u`` or ``|``, then a non-space
    character anywhere in the text; the slash removed is the first of the text.
    """
    t = _col(text)
    return F.when(
        t.rlike(f"/[ru|]{NON_WHITESPACE}"), F.regexp_replace(t, "^([^/]*)/", "$1")
    ).otherwise(t)


def clean_text(text: Column | str) -> Column:
    """Steps 1-3: breaks, links and mentions."""
    return normalize_mentions(strip_links(normalize_breaks(text)))


def split_words(text: Column | str) -> Column:
    """Split on the space character only and drop empty pieces."""
    return F.array_remove(F.split(_col(text), " "), "")


def _detach(word_and_run: Column) -> Column:
    word, run = word_and_run["w"], word_and_run["run"]
    rest = F.call_function("translate", word, run, F.lit(""))
    return F.when(run == "", F.array(word)).otherwise(F.concat(F.array(rest), F.split(run, "")))


def detach_punctuation(words: Column | str) -> Column:
    """Move each word's first maximal run of boundary characters into tokens.

    Every occurrence of the run's characters is deleted from the word, and the
    remainder is followed by each run character as a token of its own. Other
    boundary characters stay inside the word: ``3.14`` gives ``314`` and ``.``.
    """
    with_runs = F.transform(
        _col(words),
        lambda w: F.struct(w.alias("w"), F.regexp_extract(w, f"{BOUNDARY_CLASS}+", 0).alias("run")),
    )
    return F.flatten(F.transform(with_runs, _detach))


def fold_tokens(tokens: Column | str) -> Column:
    """Lower-case each token, delete the 21 symbols and drop empty tokens."""
    folded = F.transform(_col(tokens), lambda t: F.translate(F.lower(t), DELETED_SYMBOLS, ""))
    return F.filter(folded, lambda t: t != "")


# A word in which something stands between two runs of boundary characters, such as ``a.m.``.
_TWO_RUNS = f"{BOUNDARY_CLASS}[^ {BOUNDARY_CHARS}]+{BOUNDARY_CLASS}"


def fold_text(cleaned: Column | str) -> Column:
    """Steps 4-6 on a text that has been through ``clean_text``: its tokens with spaces between them.

    Where no word has two runs of boundary characters, the steps are the same on the whole text as
    word by word, and take a fraction of the time: each run moves behind its word and apart,
    and the text is folded before it is split. Other texts go word by word.
    """
    c = _col(cleaned)
    behind = F.regexp_replace(c, f"({BOUNDARY_CLASS}+)([^ {BOUNDARY_CHARS}]*+)", "$2 $1")
    apart = F.regexp_replace(behind, f"(?<={BOUNDARY_CLASS})(?={BOUNDARY_CLASS})", " ")
    whole = F.translate(F.lower(apart), DELETED_SYMBOLS, "")
    by_word = F.array_join(fold_tokens(detach_punctuation(split_words(c))), " ")
    return F.when(c.rlike(_TWO_RUNS), by_word).otherwise(whole)


def tokens_of_clean(cleaned: Column | str) -> Column:
    """Steps 4-6 on a text that has been through ``clean_text``, as a list."""
    return split_words(fold_text(cleaned))


def tokenize(text: Column | str) -> Column:
    """Steps 1-6: the full token list of a text, punctuation tokens included."""
    return tokens_of_clean(clean_text(text))


def word_gate(tokens: Column | str) -> Column:
    """The token list with every token that holds a boundary character set to NULL."""
    return F.transform(
        _col(tokens), lambda t: F.when(t.rlike(BOUNDARY_CLASS), F.lit(None)).otherwise(t)
    )


def _skip(arr: Column, n: int) -> Column:
    return F.slice(arr, n + 1, F.greatest(F.size(arr) - n, F.lit(0)))


def present(items: Column | str) -> Column:
    """The non-NULL items of a list, in order."""
    return F.filter(_col(items), lambda t: t.isNotNull())


def unigram_array(gated: Column | str) -> Column:
    """Tokens without boundary characters, in order."""
    return present(gated)


def pair_array(gated: Column | str) -> Column:
    """Position by position, the token joined by ``_`` to the next one, or NULL.

    ``concat`` gives NULL when either side is NULL, so pairs that touch
    punctuation are NULL; ``zip_with`` pads the shifted list with NULL at its end.
    """
    g = _col(gated)
    return F.zip_with(g, _skip(g, 1), lambda a, b: F.concat(a, F.lit("_"), b))


def triple_array(pairs: Column | str, gated: Column | str) -> Column:
    """Position by position, a pair joined by ``_`` to the token after it, or NULL."""
    return F.zip_with(_col(pairs), _skip(_col(gated), 2), lambda ab, c: F.concat(ab, F.lit("_"), c))


def bigram_array(gated: Column | str) -> Column:
    """Adjacent token pairs joined by ``_``, never across punctuation."""
    return present(pair_array(gated))


def trigram_array(gated: Column | str) -> Column:
    """Consecutive token triples joined by ``_``, never across punctuation."""
    return present(triple_array(pair_array(gated), gated))


def render(items: Column | str) -> Column:
    """Every item followed by one space; an empty list gives the empty string."""
    arr = _col(items)
    return F.when(F.size(arr) > 0, F.concat(F.array_join(arr, " "), F.lit(" "))).otherwise(F.lit(""))


# Texts are cut into terms in parts of about this many bytes, which a processor's cache can hold.
_PART_BYTES = 1 << 20
# A bit for each boundary character, 0 for other bytes.
_BOUNDARY_BIT = np.array([1 << BOUNDARY_CHARS.find(chr(c)) if chr(c) in BOUNDARY_CHARS else 0 for c in range(256)], np.uint8)
_IS_BOUNDARY = _BOUNDARY_BIT > 0
_IS_DELETED = np.isin(np.arange(256), [ord(c) for c in DELETED_SYMBOLS])
_ENCODED_WHITESPACE = [int.from_bytes(c.encode()) for c in WHITESPACE_LIST if c != " "]
_IS_WHITESPACE = np.isin(np.arange(256), [c for c in _ENCODED_WHITESPACE if c < 128])


def _count_before(flags: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` before each place, the end included."""
    counts = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=counts[1:])
    return counts


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` together, and where each begins and the last one ends."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _pieces(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of set flags begin and end; none goes on from one text into the next."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[ends] = True
    cut[1:] |= ~np.concatenate([inside[1:], [False]])
    end = np.flatnonzero(inside & cut[1:]) + 1
    cut = np.zeros(len(inside), bool)
    cut[ends[ends < len(inside)]] = True
    cut[1:] |= ~inside[:-1]
    return np.flatnonzero(inside & cut), end


def fold_lowered(lowered: pa.Array) -> pa.Array:
    """``fold_text`` for texts that are in lower case already, over a whole Arrow batch.

    Characters that stay move up by what goes before them, and behind each word there is room for
    its first run of boundary characters, with a space before each."""
    lowered = lowered.fill_null("")
    if not len(lowered):
        return lowered
    chars, ends = _bytes_of(lowered)
    at = np.flatnonzero(_IS_BOUNDARY[chars])
    stays, room = ~_IS_DELETED[chars], np.zeros(len(chars) + 1, np.int32)
    if len(at):
        _, word_end = _pieces(chars != ord(" "), ends)
        word = np.searchsorted(word_end, at, side="right")
        new_word = np.concatenate([[True], word[1:] != word[:-1]])
        new_run = new_word | np.concatenate([[True], at[1:] != at[:-1] + 1])
        run = np.cumsum(new_run) - 1
        first_run = np.maximum.accumulate(np.where(new_word[new_run], np.arange(run[-1] + 1), 0))[run]
        held = np.bitwise_or.reduceat(_BOUNDARY_BIT[chars[at]], np.flatnonzero(new_run))
        stays[at[(_BOUNDARY_BIT[chars[at]] & held[first_run]) > 0]] = False
        moved = run == first_run
        at, behind = at[moved], word_end[word[moved]]
        turn = np.arange(len(at)) - np.maximum.accumulate(np.where(new_word[moved], np.arange(len(at)), 0))
        np.add.at(room, behind, 2)
    place = _count_before(stays)
    shift = np.cumsum(room, dtype=np.int32)
    folded = np.full(place[-1] + shift[-1], ord(" "), np.uint8)
    folded[(place + shift)[:-1][stays]] = chars[stays]
    if len(at):
        folded[place[behind] + shift[behind] - room[behind] + 2 * turn + 1] = chars[at]
    return pa.StringArray.from_buffers(len(lowered), pa.py_buffer((place + shift)[ends]), pa.py_buffer(folded))


def _whitespace(chars: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space other than U+0020."""
    found = _IS_WHITESPACE[chars]
    first = np.flatnonzero(chars >= 0xC2)
    if len(first):
        code = np.concatenate([chars, [0, 0]]).astype(np.int32)
        code = code[first] << 16 | code[first + 1] << 8 | code[first + 2]
        for size, value in ((2, code >> 8), (3, code)):
            at = first[np.isin(value, [c for c in _ENCODED_WHITESPACE if c >> 8 * (size - 1) >= 0xC2])]
            for k in range(size):
                found[at + k] = True
    return found


def terms_of_texts(folded: pa.Array) -> pa.Array:
    """All tokens, then unigrams, bigrams and trigrams, of each text that has been through ``fold_text``.

    They are split where they hold white space themselves. Every unigram appears twice and
    punctuation marks are terms. NULL has no terms.

    With one ``_`` between the tokens of a text, each of its terms is a stretch of that text. So terms
    are found as pairs of places, and their characters are copied once, at the end.
    """
    folded = folded.fill_null("")
    if not len(folded):
        return pa.array([], pa.list_(pa.string()))
    chars, ends = _bytes_of(folded)
    if len(folded) > 1 and len(chars) > _PART_BYTES:
        half = len(folded) // 2
        return pa.concat_arrays([terms_of_texts(folded[:half]), terms_of_texts(folded[half:])])

    inside = chars != ord(" ")
    start, end = _pieces(inside, ends)
    if not len(start):
        return pa.array([[]] * len(folded), pa.list_(pa.string()))
    text = np.searchsorted(ends[1:], start, side="right")
    # One separator stays before each token.
    stays = inside.copy()
    stays[np.maximum(start - 1, 0)] = True
    place = _count_before(stays)
    start, end = place[start], place[end]
    chars = np.where(inside, chars, ord("_")).astype(np.uint8)[stays]

    marks = _count_before(_IS_BOUNDARY[chars])
    word = marks[start] == marks[end]
    pair = word[:-1] & word[1:] & (text[:-1] == text[1:])
    lists = [(np.arange(len(start)), 1), *[(np.flatnonzero(x), n) for n, x in enumerate((word, pair, pair[:-1] & pair[1:]), 1)]]
    sizes = np.array([np.bincount(text[at], minlength=len(folded)) for at, _ in lists])
    # Where the terms of each list begin, text by text.
    begin = (np.cumsum(sizes.T) - sizes.T.ravel()).reshape(sizes.T.shape).T
    low, high = np.empty((2, sizes.sum()), np.int32)
    for (at, n), size, first in zip(lists, sizes, begin):
        to = np.arange(len(at)) + np.repeat(first - np.cumsum(size) + size, size)
        low[to], high[to] = start[at], end[at + n - 1]
    ends = _count_before(sizes.sum(axis=0))

    space = _whitespace(chars)
    if space.any():
        # Stretches without white space; a term has a piece in each that it overlaps.
        edge = np.diff(np.concatenate([[True], space, [True]]))
        opens, closes = np.flatnonzero(edge)[::2].astype(np.int32), np.flatnonzero(edge)[1::2].astype(np.int32)
        edges = np.cumsum(edge, dtype=np.int32)
        closed = edges[low] // 2
        pieces = (edges[high - 1] + 1) // 2 - closed
        term = np.repeat(np.arange(len(low)), pieces)
        stretch = np.arange(len(term)) + np.repeat(closed - np.cumsum(pieces) + pieces, pieces)
        low, high = np.maximum(low[term], opens[stretch]), np.minimum(high[term], closes[stretch])
        ends = _count_before(pieces)[ends]

    size = high - low
    to = _count_before(size)
    copied = chars[np.arange(to[-1], dtype=np.int32) + np.repeat(low - to[:-1], size)]
    terms = pa.StringArray.from_buffers(len(size), pa.py_buffer(to), pa.py_buffer(copied))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms)
