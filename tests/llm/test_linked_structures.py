"""Fingerprint groups, conversation tries and token alignments against brute force on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import reduce

import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regsync.llm import conversation_trie, list_ranking, simhash_trie, token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD_TEXTS = [None, "", " ", "a", "a b", "A  b\n\n c\r\n d", "été café  x\n y", "　x y　 z ", "▁ a▁b", "<|endoftext|> <s> a",
             "<0x0A>x 😀😀", "x" * 700, "tab\tand\x0bmore \n", "word " * 400, "a\n b\n  c \n\n", "it's 12,5 % (of) it."]


# Fingerprints

def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes, linked):
    """The least node that links lead to from each node."""
    found = {}
    for start in sorted(nodes):
        waiting = [start]
        while waiting:
            if (node := waiting.pop()) not in found:
                found[node] = start
                waiting += [other for other in nodes if other not in found and linked(node, other)]
    return found


def test_fingerprints_and_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [*ODD_TEXTS, "a", "A", *(" ".join([*base[:i], "other", *base[i:]]) for i in range(0, 300, 12))]
    rows = [(i, text, "kept out") for i, text in enumerate(texts)] + [(3, "a", "repeated row")]
    got = simhash_trie.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string, bits string")).collect()
    prints = {i: brute_fingerprint(text) for i, text, _ in rows}
    groups = least_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter(
        (i, prints[i], groups[i]) for i, _, _ in rows)
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("most_in_task", [3, 1 << 18])
def test_trie_links_connect_all_near_fingerprints(spark, most_in_task):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for value in list(prints):
        for _ in range(6):  # chains of near ones, and some that are one bit too far
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 3, 4])))
            prints.add(value)
    named = dict(enumerate(sorted(prints)))
    signed = [(i, value - 2**64 * (value >> 63)) for i, value in named.items()]
    links = simhash_trie.linked_prints(spark.createDataFrame(signed, "node long, bits long"), most_in_task).collect()
    near = lambda a, b: (named[a] ^ named[b]).bit_count() <= 3
    pairs = {frozenset(link) for link in links}
    assert least_reachable(named, lambda a, b: {a, b} in pairs) == least_reachable(named, near)


def test_no_documents_have_no_groups(spark):
    assert simhash_trie.group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Conversations

def brute_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    def subtree(node):
        return [node] + [n for child in children[node] for n in subtree(child)]
    rows = Counter()
    for node, convs in members.items():
        below = subtree(node)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows[min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
             sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


def test_trie_of_conversations_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ORDERED_TURNS", 4)
    monkeypatch.setattr(conversation_trie, "ORDERED_ARCS", 16)
    monkeypatch.setattr(conversation_trie, "rank_list", lambda links: list_ranking.rank_list(links, walked=10))
    rng = random.Random(3)  # made-up chats, many of which begin alike
    says = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "hi there", " a\tb  c "]))
    conversations = {c: [("user", "hi")] * (c % 3) + [says() for _ in range(rng.randrange(5))] for c in range(40)}
    conversations |= {40: [("user", "hi")] * 30, 41: [("user", "hi")] * 30, 42: []}
    rows = [(c, i or None, role or None, text or None, 0) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert Counter(map(tuple, conversation_trie.shared_openings(turns, members).collect())) == brute_trie(conversations)


def test_no_conversations_have_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.shared_openings(turns).count() == 0


# Tokens

def brute_alignment(text):
    """Ids of either side, groups and links of a text, from whole encodings."""
    a_tokenizer, b_tokenizer = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_tokenizer.encode_special_tokens = True
    known = token_alignment.aligner(*FILES)
    a, b = (a_tokenizer.encode(f" {text}", add_special_tokens=False).ids, b_tokenizer.encode(text)) if text else ([], [])
    a_bytes, b_bytes = [known._a_bytes[i] for i in a], [known._b_bytes[i] for i in b]
    if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
        return 0, 0, "", Counter()
    at = lambda parts: [(len(b"".join(parts[:i])), len(b"".join(parts[:i + 1]))) for i in range(len(parts))]
    a_at, b_at = at(a_bytes), at(b_bytes)
    ends = sorted({end for _, end in a_at} & {end for _, end in b_at})
    groups = ";".join("|".join(",".join(str(i) for i, (_, end) in zip(ids, places) if start < end <= stop)
                               for ids, places in ((a, a_at), (b, b_at))) for start, stop in zip([0, *ends], ends))
    links = Counter((i, j) for i, (s, e) in zip(a, a_at) for j, (t, f) in zip(b, b_at) if s < f and t < e)
    return len(a), len(b), groups, links


@pytest.mark.parametrize("range_bytes", [7, 1 << 16])
def test_alignment_equals_brute_force(spark, range_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD_TEXTS, "a b"])], "doc_id long, text string, links string")
    rows = token_alignment.weigh_links(token_alignment.align_tokens(docs, *FILES, range_bytes=range_bytes)).collect()
    expected = {i: brute_alignment(t) for i, t in enumerate([*ODD_TEXTS, "a b"])}
    counts = sum((links for *_, links in expected.values()), Counter())
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert sorted(r.doc_id for r in rows) == sorted(expected) and {r.links for r in rows} == {"x"}
    for r in rows:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.alignment.n_a, r.alignment.n_b, r.alignment.groups) == (n_a, n_b, groups)
        assert r.alignment.n_groups == groups.count("|") and r.alignment.n_links == links.total()
        assert Counter({(x.a, x.b): x.n for x in r.alignment.links}) == links
        assert r.weight.n_best == sum(n for pair, n in links.items() if counts[pair] == best[pair[1]])
        assert r.weight.count_sum == sum(n * counts[pair] for pair, n in links.items())


def test_fragments_join_in_any_order():
    known, rng = token_alignment.aligner(*FILES), random.Random(4)
    for text in filter(None, ODD_TEXTS):
        data = f" {text}".encode()
        for _ in range(20):
            cuts = sorted({0, len(data), *(rng.randrange(len(data)) for _ in range(5))})
            parts = [known.fragment(data[a:b]) for a, b in zip(cuts, cuts[1:])]
            while len(parts) > 1:
                i = rng.randrange(len(parts) - 1)
                parts[i:i + 2] = [reduce(known.join, parts[i:i + 2])]
            assert known.close(parts[0]) == known.whole([text])[0]


def test_no_documents_have_no_alignment(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.weigh_links(token_alignment.align_tokens(docs, *FILES)).count() == 0
