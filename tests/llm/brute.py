"""Plain restatements of what the corpus operators compute, for comparison on small texts."""

import re


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def alnum_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size=4):
    words = spaced_words(lower(text))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def similar(rows, percent=85):
    """doc_id -> (set size, smallest linked doc_id)."""
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets}


def without_repeated_lines(texts, min_words):
    """Each text's lines without the runs of `min_words` words or more that occur before and apart from them."""
    first, out = {}, []
    for d, lines in enumerate(texts):
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= min_words]
        gone = set()
        for a, b in runs:
            doc, at = first.setdefault(tuple(lines[a:b]), (d, a))
            if doc != d or at + b - a <= a:
                gone |= set(range(a, b))
        out.append([line for i, line in enumerate(lines) if i not in gone])
    return out


def repeats(text, size=8):
    """Words inside windows that occur twice, and the longest repeat."""
    words = spaced_words(text)
    places = {}
    for i in range(len(words) - size + 1):
        places.setdefault(tuple(words[i : i + size]), []).append(i)
    covered = {j for v in places.values() if len(v) > 1 for i in v for j in range(i, i + size)}
    longest = 0
    for v in places.values():
        for a in v:
            for b in v:
                n = 0
                while a < b and b + n < len(words) and words[a + n] == words[b + n]:
                    n += 1
                longest = max(longest, n if n >= size else 0)
    return len(covered), longest
