"""Plain-Python statements of chunking and crawling, used as test oracles."""

from __future__ import annotations

from collections import defaultdict

import regex

TOKEN = regex.compile(r"[\p{L}\p{N}]+|[^\p{L}\p{N} \t\n\r]")


def n_tokens(text: str) -> int:
    return 2 + len(TOKEN.findall(text))


def chunk(text: str, threshold: int = 300, count=n_tokens) -> tuple[list[int], list[int]]:
    """Count the text from the last cut through every full stop; cut once over the threshold."""
    cut, ends, toks = 0, [], []
    for i, ch in enumerate(text):
        if ch == ".":
            n = count(text[cut:i + 1])
            if n > threshold:
                ends.append(i + 1)
                toks.append(n)
                cut = i + 1
    if cut < len(text):
        ends.append(len(text))
        toks.append(count(text[cut:]))
    return ends, toks


def crawl(edges: list[tuple[str, int, str, int]], root: str) -> list[tuple[int, str, str, int]]:
    """First-in first-out crawl, each category expanded once: (ord, title, category, depth)."""
    listing = defaultdict(dict)
    for category, pos, member, ns in edges:
        listing[category][pos] = (member, ns)
    queue, queued, depth, out = [root], {root}, {root: 0}, []
    i = 0
    while i < len(queue):
        category = queue[i]
        i += 1
        for pos in sorted(listing[category]):
            member, ns = listing[category][pos]
            if ns == 14:
                if member not in queued:
                    queued.add(member)
                    queue.append(member)
                    depth[member] = depth[category] + 1
            else:
                out.append((member, category, depth[category] + 1))
    return [(n, t, c, d) for n, (t, c, d) in enumerate(out)]
