"""The corpus operations in plain Python over small lists of rows, to compare
results with."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

SPACES = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_az(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_lines(docs, min_docs=3, min_length=20):
    """{doc_id: (n_lines, n_dropped, kept text)} for unique ids."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[lower_az(line).strip(SPACES)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = lower_az(line).strip(SPACES)
            if len(key) < min_length or len(holders[key]) < min_docs or max(holders[key]) == doc_id:
                kept.append(line)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def fingerprint(text, k=3):
    words = WORD.findall(lower_az(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicate_groups(docs, k=3, distance=3):
    """{doc_id: (fingerprint in hex, component)} by comparing all pairs."""
    prints = {d: fingerprint(t, k) for d, t in docs}
    group = {d: d for d in prints}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                ra, rb = sorted((root(a), root(b)))
                group[rb] = ra
    return {d: (f"{prints[d]:016x}", root(d)) for d in ids}


PII = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_data(text):
    """Sorted (start, rank, end, kind) of the four checked kinds."""
    found = []
    for rank, (kind, pattern) in enumerate(PII.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def targets(sizes, weights, limit=3):
    """Shares of sum(sizes) by weight, capped at limit times a source's size,
    resharing the excess until no target is above its cap."""
    capped, out = set(), {}
    while True:
        free = [s for s in sizes if s not in capped]
        left = sum(sizes.values()) - sum(limit * sizes[s] for s in capped)
        out = {s: limit * sizes[s] for s in capped} | {
            s: left * weights[s] / sum(weights[x] for x in free) for s in free
        }
        over = {s for s in free if out[s] > limit * sizes[s] and not math.isclose(out[s], limit * sizes[s])}
        if not over:
            return out
        capped |= over


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced character makes a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelling_variants(words, min_length=7, min_count=2, dominance=10):
    """Rows (word, form, root, n, n_near, form_n) by comparing all pairs."""
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= dominance * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def conversation_nodes(conversations):
    """Rows (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved words, ids that end) from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = tuple(c for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, ends))
    return rows


def word_likelihood(training, text):
    """(tokens, known tokens, log10 probability) by word counts plus one."""
    counts = Counter(w for t in training for w in [*WORD.findall(lower_az(t or "")), None])
    total, tokens = sum(counts.values()), [*WORD.findall(lower_az(text or "")), None]
    known = sum(counts[t] > 0 for t in tokens)
    return len(tokens), known, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
