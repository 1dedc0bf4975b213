"""A plain-Python statement of the tokenizer rules, used only to check the Spark one.

It works on one string at a time with Python's own notion of white space and
lower-casing, which is what the rules are defined by.
"""

from __future__ import annotations

import re

BOUNDARY = set("!?;:.,")
SYMBOLS = set("#$%&*+<=>@^`~\"\\()[]{}")


def clean(text: str) -> str:
    text = re.sub(r"[\s+]\\n[\s+]", " ", text)
    text = text.replace("\\n", " ")
    for scheme in ("http", "https"):
        text = re.sub(r"\(" + scheme + r"://\S+\)\.", ".", text)
    for scheme in ("http", "https"):
        text = re.sub(scheme + r"://\S+", "", text)
    text = text.replace("[", "").replace("]", "")
    if re.search(r"/[ru|]\S", text):
        text = text.replace("/", "", 1)
    return text


def words(text: str) -> list[str]:
    return [w for w in text.split(" ") if w]


def detach(ws: list[str]) -> list[str]:
    out = []
    for w in ws:
        m = re.search(r"[!?;:.,]+", w)
        if m is None:
            out.append(w)
            continue
        run = m.group(0)
        out.append("".join(ch for ch in w if ch not in run))
        out.extend(run)
    return out


def fold(tokens: list[str]) -> list[str]:
    folded = ("".join(ch for ch in t.lower() if ch not in SYMBOLS) for t in tokens)
    return [t for t in folded if t]


def tokens_of(text: str) -> list[str]:
    return fold(detach(words(clean(text))))


def has_boundary(t: str) -> bool:
    return any(ch in BOUNDARY for ch in t)


def render(items: list[str]) -> str:
    return "".join(i + " " for i in items)


def sanitize(text: str | None):
    if text is None:
        return (None, None, None, None)
    t = tokens_of(text)
    uni = [x for x in t if not has_boundary(x)]
    bi = [f"{a}_{b}" for a, b in zip(t, t[1:]) if not (has_boundary(a) or has_boundary(b))]
    tri = [f"{a}_{b}_{c}" for a, b, c in zip(t, t[1:], t[2:])
           if not (has_boundary(a) or has_boundary(b) or has_boundary(c))]
    return (render(t), render(uni), render(bi), render(tri))


def term_bag(text: str | None) -> list[str]:
    if text is None:
        return []
    return [w for s in sanitize(text) for w in s.split()]
