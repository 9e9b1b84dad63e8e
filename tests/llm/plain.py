"""Naive reference implementations of the exact operators, written for clarity rather than scale."""

import hashlib
import heapq
import re
from collections import Counter

import numpy as np
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def compute_simhash(text, shingle_size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, min(shingle_size, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def connected_components(ids, fingerprints, max_distance=4):
    """Return the minimum id in each row's connected component, using all-pairs Hamming distances."""
    hashes = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    labels = np.array([np.inf if doc_id is None else doc_id for doc_id in ids])
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, np.inf).min(axis=1)
    ):
        labels = next_labels
    return [None if doc_id == np.inf else int(doc_id) for doc_id in labels]


def remove_duplicate_spans(docs, window_size=13):
    """Return the words of each (id, text) after removing windows that also occur in a document with a smaller id."""
    min_id_by_window = {}
    for doc_id, text in sorted(
        ((doc_id, text or "") for doc_id, text in docs if doc_id is not None),
        reverse=True,
    ):
        min_id_by_window.update(
            dict.fromkeys(sliding_windows(split_words(text), window_size), doc_id)
        )
    results = []
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return results


def compute_mixing_targets(sizes, weight_cycle=(1, 2, 3), max_copies=3):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(names)
    }
    remaining_budget, capped_targets = sum(sizes.values()), {}
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > max_copies * sizes[name]]
        if not over_cap:
            return capped_targets | shares
        for name in over_cap:
            capped_targets[name] = max_copies * sizes[name]
            remaining_budget -= capped_targets[name]
            del weights[name]


def pack_best_two_fit(lengths, capacity):
    """Fill bins one at a time using best-two-fit bin packing, with a brute-force search over all item pairs."""
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, b, a)
            for i, a in enumerate(unpacked)
            for b in unpacked[i + 1 :]
            if current_bin[-1] < a + b <= free_space
        ]
        if len(current_bin) > 1 and pairs:
            _, shorter, longer = max(pairs)
            unpacked.remove(shorter)
            unpacked.remove(longer)
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            current_bin += [longer, shorter]
        bins.append(current_bin)
    return bins


def compute_text_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    windows = sliding_windows(words, 8)
    first_index_by_line = {}
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(
            1
            for i, line in enumerate(lines)
            if split_words(line) and first_index_by_line.setdefault(line, i) < i
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def find_nearest_neighbours(vectors_by_id, query_ids, k):
    """Return each query's k nearest neighbours as (distance, id) pairs, excluding the query itself."""
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()), np.float64)
    neighbours = {}
    for query_id in query_ids:
        distances = np.sqrt(
            ((matrix - np.array(vectors_by_id[query_id], np.float64)) ** 2).sum(axis=1)
        )
        neighbours[query_id] = sorted(
            pair
            for pair in zip(distances.tolist(), ids.tolist())
            if pair[1] != query_id
        )[:k]
    return neighbours


def find_min_cost_repair(role_initials, faults, costs=(2, 3, 2, 1)):
    """Return the cost, audit string and resulting role initials of the optimal repair, using uniform-cost search."""
    relabel_cost, delete_cost, insert_cost, truncation_cost = costs
    heap, visited = [(0, "", 0, "")], set()
    while True:
        cost, audit, position, output_roles = heapq.heappop(heap)
        if position == len(role_initials) and re.fullmatch("(s?(ua)+)?", output_roles):
            return cost, audit, output_roles
        if (position, output_roles) in visited or not re.fullmatch(
            "s?(ua)*u?", output_roles
        ):
            continue
        visited.add((position, output_roles))
        edits = [(insert_cost, "I", 0, role) for role in "ua"]
        if position < len(role_initials):
            edits.append((delete_cost, "D", 1, ""))
            if faults[position] not in ("blank", "duplicate"):
                penalty = truncation_cost * (faults[position] == "truncated")
                edits += [
                    (penalty, "K", 1, role_initials[position]),
                    *((penalty + relabel_cost, "R", 1, role) for role in "ua"),
                ]
        for edit_cost, edit, step, role in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, position + step, output_roles + role),
            )


def build_conversation_report(turns):
    """Return the fault counts, cost and audit of a conversation's (turn, role, text), and its repaired (role, text)."""
    turns = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in turns
    )
    turn_numbers = {turn for has_number, turn, *_ in turns if has_number}
    messages = [turn[2:] for turn in turns]
    faults = []
    for i, (role, text) in enumerate(messages):
        if not split_words(text):
            faults.append("blank")
        elif (role, text) in messages[:i]:
            faults.append("duplicate")
        else:
            faults.append(None if split_words(text)[-1][-1] in ".!?" else "truncated")
    role_initials = [role[:1] or "?" for role, _ in messages]
    cost, audit, output_roles = find_min_cost_repair(role_initials, faults)

    repaired = []
    message_iter = iter(messages)
    role_iter = iter(output_roles)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(message_iter)
        if edit != "D":
            expected_role = {"u": "user", "a": "assistant"}.get(next(role_iter))
            repaired.append((role if edit == "K" else expected_role, text))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev + curr not in ("su", "ua", "au")
        for prev, curr in zip(role_initials, role_initials[1:])
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), repaired


def hash_transcript(messages):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in messages).encode()
    ).hexdigest()
