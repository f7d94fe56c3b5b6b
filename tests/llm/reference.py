"""Slow, plain versions of the corpus operators, for comparison."""

import hashlib
import re
from collections import Counter

import numpy as np

WORD = re.compile("[^\x20\x09-\x0D]+")


def structure(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def shingle_set(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def smallest_reachable(ids, links):
    """The smallest id that links lead to, for each id."""
    lead = {i: i for i in ids}

    def find(x):
        while lead[x] != x:
            x = lead[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        lead[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def near_documents(texts, percent):
    """texts: {id: text}. Returns {id: (set size, smallest reachable id)}."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = Counter((a, b) for ids in holders.values() for k, a in enumerate(ids) for b in ids[k + 1 :])
    links = [(a, b) for (a, b), n in pairs.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    lead = smallest_reachable(sets, links)
    return {i: (len(s), lead[i]) for i, s in sets.items()}


def near_vectors(rows, cosine):
    """rows: [(id, vector or None)]. Returns [(id, links, smallest reachable id)]."""
    good = []
    for at, (_, v) in enumerate(rows):
        if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v):
            unit = np.array(v, float)
            good.append((at, unit / np.linalg.norm(unit)))
    links, count = [], Counter()
    for k, (a, x) in enumerate(good):
        for b, y in good[k + 1 :]:
            if len(x) == len(y) and x @ y >= cosine:
                links.append((rows[a][0], rows[b][0]))
                count[a] += 1
                count[b] += 1
    lead = smallest_reachable([i for i, _ in rows], links)
    return [(i, count[at], lead[i]) for at, (i, _) in enumerate(rows)]


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_tree(nodes):
    """The root over nodes, eight to a parent, and each node's siblings (left, right) level by level."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for r, run in enumerate(runs):
            for j in range(len(run)):
                for i in below[8 * r + j]:
                    steps[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
        below = [sum(below[k : k + 8], []) for k in range(0, len(nodes), 8)]
        nodes = [_digest(*run) for run in runs]
    return nodes[0], steps


def merkle_rows(rows):
    """rows: [(key, group, leaf)]. Returns [(key, group, leaf, subroot, root, steps)]."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [merkle_tree([r[2] for r in groups[g]]) for g in order]
    root, top = merkle_tree([t[0] for t in trees])
    return [
        (*row, subroot, root, own + upper)
        for g, (subroot, steps), upper in zip(order, trees, top)
        for row, own in zip(groups[g], steps)
    ]


def _passes_luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def personal_data(text):
    """Kind, start and end of data of a fixed form, by plain patterns."""

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _passes_luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, form, good in forms for m in re.finditer(form, text) if good(m)]


def _ends(tokens):
    ends, at = [], 0
    for i, piece in tokens:
        ends.append((i, at, at + len(piece)))
        at += len(piece)
    return ends


def alignment(texts):
    """texts: for each text None or two lists of (id, bytes). Returns the figures of its alignment."""
    links, found = [], []
    for sides in texts:
        a, b = map(_ends, sides) if sides else ((), ())
        links.append([(x, y) for x, s, e in a for y, t, f in b if s < f and t < e])
    count = Counter(pair for own in links for pair in set(own))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    for sides, own in zip(texts, links):
        if not sides:
            found.append((0, 0, 0, 0, 0, 0, ""))
            continue
        a, b = map(_ends, sides)
        cuts = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
            for low, high in zip(cuts, cuts[1:])
        ]
        figures = (sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own))
        found.append((len(a), len(b), len(groups), len(own), *figures, _digest(";".join(groups))))
    return found
