"""Brute-force reference implementations shared by several tests."""

import hashlib
import re
from itertools import groupby

import xxhash


def naive_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def naive_substring_dedup(texts, min_bytes):
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        is_removed = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                is_removed[start : start + min_bytes] = [True] * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [
            list(span)
            for removed, span in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        deduplicated = bytes(
            byte for byte, removed in zip(data, is_removed, strict=True) if not removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [{"start": span[0], "end": span[-1] + 1} for span in spans],
                deduplicated,
            )
        )
    return rows


def sha256_of(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(doc):
    fields = [doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256_of(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_paths(nodes, fanout):
    """Return the Merkle root of the digests, and each leaf's path of (left, right) siblings up to the root."""
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for path, position in zip(paths, positions, strict=True):
            group, i = groups[position // fanout], position % fanout
            path.append({"left": "".join(group[:i]), "right": "".join(group[i + 1 :])})
        nodes, positions = [sha256_of(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], paths


def naive_merkle_proofs(docs, fanout=3):
    """Compute each document's leaf hash, subroot, root and proof by building the full trees in memory."""
    sources = sorted(
        {doc["source"] for doc in docs},
        key=lambda src: (src is not None, (src or "").encode()),
    )
    groups = [
        sorted(
            (doc for doc in docs if doc["source"] == src), key=lambda doc: doc["doc_id"]
        )
        for src in sources
    ]
    trees = [
        merkle_paths([leaf_hash(doc) for doc in group], fanout) for group in groups
    ]
    root, upper_paths = merkle_paths([subroot for subroot, _ in trees], fanout)
    return [
        {
            "doc_id": doc["doc_id"],
            "leaf": leaf_hash(doc),
            "subroot": subroot,
            "root": root,
            "proof": path + upper,
        }
        for group, (subroot, paths), upper in zip(
            groups, trees, upper_paths, strict=True
        )
        for doc, path in zip(group, paths, strict=True)
    ]


def naive_mixture_targets(sizes, weights, budget, max_copies):
    """Allocate the budget by weight, repeatedly capping sources at ``max_copies`` and redistributing the remainder."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_copies * sizes[source] for source in over_cap}
    return capped
