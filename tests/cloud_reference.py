"""A plain-Python word cloud over a handful of texts, written from the
specification, to check the distributed version against."""

from __future__ import annotations

import math
import re
from collections import Counter

TOKEN = re.compile(r"\w[\w']*")


def tokens(text: str) -> list[str]:
    out = []
    for t in TOKEN.findall(text):
        if t.lower().endswith("'s"):
            t = t[:-2]
        if t and not t.isdigit():
            out.append(t)
    return out


def _display(counter: Counter) -> dict[str, tuple[str, int]]:
    by_lower: dict[str, Counter] = {}
    for spelling, n in counter.items():
        by_lower.setdefault(spelling.lower(), Counter())[spelling] += n
    shown = {}
    for low, spellings in by_lower.items():
        best = sorted(spellings.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        shown[low] = (best, sum(spellings.values()))
    return shown


def cloud(texts: list[str], stop_lower: set[str], max_words: int = 200, threshold: float = 30.0):
    uni, bi = Counter(), Counter()
    for text in texts:
        toks = tokens(text)
        for a, b in zip(toks, toks[1:]):
            if a.lower() not in stop_lower and b.lower() not in stop_lower:
                bi[f"{a} {b}"] += 1
        for t in toks:
            if t.lower() not in stop_lower:
                uni[t] += 1
    groups = _display(uni)
    key_of = {}
    for low in groups:
        single = low[:-1] if low.endswith("s") and not low.endswith("ss") else None
        key_of[low] = single if single in groups else low
    terms = {}
    for low, (term, n) in groups.items():
        k = key_of[low]
        t, m = terms.get(k, (None, 0))
        terms[k] = (groups[k][0], m + n)
    n_words = sum(n for _, n in groups.values())
    colloc = {}
    for low_pair, (pair, c12) in _display(bi).items():
        a, b = low_pair.split(" ")
        k1, k2 = key_of[a], key_of[b]
        c1, c2 = terms[k1][1], terms[k2][1]
        colloc[pair] = (c12, _llr(c12, c1, c2, n_words), k1, k2)
    colloc = {p: v for p, v in colloc.items() if v[1] > threshold}
    counts = {k: n for k, (_, n) in terms.items()}
    for pair, (c12, _, k1, k2) in colloc.items():
        counts[k1] -= c12
        counts[k2] -= c12
    weighted = {terms[k][0]: n for k, n in counts.items() if n > 0}
    weighted.update({p: v[0] for p, v in colloc.items() if v[0] > 0})
    top = sorted(weighted.items(), key=lambda kv: (-kv[1], kv[0]))[:max_words]
    largest = top[0][1] if top else 1
    return ({t: n for t, n in terms.values()}, {p: (v[0], v[1]) for p, v in colloc.items()},
            [(t, n, n / largest) for t, n in top])


def _l(k, n, x):
    return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))


def _llr(c12, c1, c2, n):
    if n <= c1 or n <= c2:
        return 0.0
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    return 2 * (_l(c12, c1, p1) + _l(c2 - c12, n - c1, p2) - _l(c12, c1, p) - _l(c2 - c12, n - c1, p))
