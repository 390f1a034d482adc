"""Operators on texts against plain Python, with null, empty, repeated and unusual rows."""

from __future__ import annotations

import collections
import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import byte_bpe, fingerprints, packing, page_text, personal_data, quality, repeated_passages, shingle_join, token_matrices
from pricelake.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, ids string, start int, key string, node int, length int"
WORDS = [f"w{i}" for i in range(400)]
ODD_TEXTS = [
    None, "", " ", "\n", "a", "Ünï  cöde\n\n tail ", "it's we'll don''t 'tis", "x　  y\t", "🙂 é ﬁ İ Σς 12 345",
    "<|endoftext|> here", "BELEDİYESİ, ANKARA", "İ! İ'S (İİ) é́, İ-",  "\r\n\x1f end", "The the THE.,!? (a) -- b|c", "word " * 3000, "word " * 3000, "x" * 5000,
]


def frame(spark, texts):
    rows = [(i, text, "clash", 1, "clash", 2, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark):
    return frame(spark, ODD_TEXTS).cache()


@pytest.fixture(scope="module")
def token_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID] for text in ODD_TEXTS]


def test_packing_places_every_id_once(documents, token_ids):
    pieces = packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json")).collect()
    sequences = collections.defaultdict(list)
    found = collections.defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert ids == token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        found[piece.doc_id] += range(piece.start, piece.start + piece.length)
    assert {doc: sorted(places) for doc, places in found.items()} == {i: list(range(len(ids))) for i, ids in enumerate(token_ids)}
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 2048


def test_packing_fills_sequences():
    histogram = {length: 50 + length % 7 for length in range(1, 2049, 3)}
    patterns = packing.pack_lengths(histogram, 2048)
    placed = collections.Counter()
    for count, lengths in patterns:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += count
    assert placed == histogram
    assert sum(n * c for n, c in histogram.items()) / (2048 * sum(count for count, _ in patterns)) > 0.98


def test_token_matrices_give_documents_back(documents, token_ids):
    parts = collections.defaultdict(list)
    for row in token_matrices.token_matrices(documents, tokenizer_file("word_bpe_49k.json")).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == 2048
        for a, b, doc, start in zip(row.cumulative_lengths, row.cumulative_lengths[1:], row.doc_ids, row.starts):
            assert positions[a:b].tolist() == list(range(b - a))
            parts[doc].append((start, ids[a:b].tolist()))
    assert [sum((ids for _, ids in sorted(parts[i])), []) for i in range(len(token_ids))] == token_ids


def test_byte_bpe_equals_tiktoken_and_decodes(documents):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(documents, path), path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def passages():
    shared = " ".join(WORDS[:60])
    texts = [*ODD_TEXTS, f"start {shared} end", f"{shared}", f"\tother  {' '.join(WORDS[20:54])} x", f"other {' '.join(WORDS[5:40])}\nx", " ".join(WORDS[100:135]), " ".join(WORDS[100:135])]
    return texts + ["same " * 34, "loop a b c " * 20, " ".join(WORDS[200:260])]


@pytest.mark.parametrize("length", [3, 35, 70])
def test_repeated_passages_equal_brute_force(spark, length):
    texts = passages()
    counts = collections.Counter(tuple(w[i : i + length]) for w in map(words_of, texts) for i in range(len(w) - length + 1))
    for row in repeated_passages.cut_repeated_passages(frame(spark, texts), length).collect():
        words = words_of(texts[row.doc_id])
        covered = set()
        for i in range(len(words) - length + 1):
            if counts[tuple(words[i : i + length])] > 1:
                covered.update(range(i, i + length))
        assert (row.n_words, row.n_removed) == (len(words), len(covered))
        assert row.kept == " ".join(word for i, word in enumerate(words) if i not in covered)


def near_texts():
    texts = passages()
    random = np.random.Generator(np.random.PCG64(5))
    for size in (6, 8, 12, 30, 80, 250):
        base = [WORDS[i] for i in random.integers(0, 400, size)]
        for edits in (0, 1, 1, 2, 3, 5):
            copy = list(base)
            for place in random.integers(0, size, edits):
                copy[place] = WORDS[random.integers(0, 400)].upper()
            texts.append(" ".join(copy))
        texts += [" ".join(base[1:]), " ".join(base + ["more"])]
    return texts


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 80)])
def test_near_copies_equal_brute_force(spark, words, percent):
    texts = near_texts()
    sets = []
    for text in texts:
        found = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    component = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= percent * len(left | right) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = shingle_join.join_similar(frame(spark, texts), words, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_rows_with_repeated_or_missing_ids_are_judged_by_their_text(spark):
    one, two, three, bad = (" ".join(WORDS[i : i + 60]) for i in (0, 100, 200, 300))
    rows = [(None, one), (None, two), (5, three), (5, one + " more"), (5, bad), (6, three), (7, ""), (7, ""), (None, None), (9, two), (9, two)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in shingle_join.keep_representatives(documents).collect()]
    expected = [(5, three), (5, one + " more"), (5, bad), (7, ""), (7, ""), (None, None), (9, two)]
    assert sorted(kept, key=str) == sorted(expected, key=str)
    table = quality.fit([*((text, 1) for text in (one, two, three)), (bad, 0)] * 20)
    good = [tuple(row) for row in quality.keep_good(documents.where("text <> ''"), table).collect()]
    assert sorted(good, key=str) == sorted(((i, text) for i, text in rows if text and text != bad), key=str)


def test_passages_are_cut_from_the_row_that_holds_them(spark):
    shared = " ".join(WORDS[:50])
    rows = [(None, f"first {shared}", "a", 1), (None, "second", "b", 2), (None, f"third {shared} end", "c", 3), (5, f"{shared} x", "d", 4), (5, "y", "e", 5), (5, "y", "e", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string, kept int")
    cut = [tuple(row) for row in repeated_passages.without_repeated_passages(documents).collect()]
    expected = [(None, "first", "a", 1), rows[1], (None, "third end", "c", 3), (5, "x", "d", 4), rows[4], rows[5]]
    assert sorted(cut, key=str) == sorted(expected, key=str)


def test_stages_keep_columns_whatever_their_names(spark):
    one, bad = " ".join(WORDS[:60]), " ".join(WORDS[300:360])
    schema = "doc_id long, text string, _row string, row int"
    documents = spark.createDataFrame([(1, one, "a", 1), (2, one, "b", 2), (3, bad, "c", 3)], schema)
    table = quality.fit([(one, 1), (bad, 0)] * 40)
    assert sorted(map(tuple, quality.keep_good(documents, table).collect())) == [(1, one, "a", 1), (2, one, "b", 2)]
    assert sorted(map(tuple, shingle_join.keep_representatives(documents).collect())) == [(1, one, "a", 1), (3, bad, "c", 3)]


def test_crowded_clusters_give_the_same_links(spark, monkeypatch):
    documents = frame(spark, near_texts())
    wanted = sorted(shingle_join.join_similar(documents).collect())
    monkeypatch.setattr(shingle_join, "BLOCK_NODES", 3)
    assert sorted(shingle_join.join_similar(documents).collect()) == wanted
    monkeypatch.setattr(shingle_join, "LARGEST_CLUSTER", 2)
    assert sorted(shingle_join.join_similar(documents).collect()) == wanted


def test_similar_sets_share_a_signature():
    random = np.random.Generator(np.random.PCG64(1))
    for percent in (80, 85):
        for _ in range(400):
            left = random.integers(0, 2**64, int(np.exp(random.uniform(1, 6.5))), dtype=np.uint64)
            lost, new = random.integers(0, 2 + len(left) // 8, 2)
            right = np.concatenate([left[lost:], random.integers(0, 2**64, new, dtype=np.uint64)])
            shared = len(left) - lost
            if not lost + new or shared <= 0 or 100 * shared < percent * (len(left) + new):
                continue
            hashes, owner = shingle_join.signatures(np.concatenate([np.sort(left), np.sort(right)]), np.array([0, len(left), len(left) + len(right)]), percent)
            assert set(hashes[owner == 0].tolist()) & set(hashes[owner == 1].tolist())


def edited(texts):
    for i in range(len(texts) - 1, -1, -1):
        text, following = texts[i] or "", texts[i - 1] or ""
        yield i, text[: len(text) - len(text) // 3] + following[: len(text) // 3]


def test_sketches_never_differ_in_more_bits_than_their_sets():
    draw = np.random.default_rng(5)
    for size in (1, 20, 70, 130, 300, 5000):
        left = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        right = np.unique(np.r_[left[size // 8 :], draw.integers(0, 2**63, size // 5).astype(np.uint64)])
        both = shingle_join.sketches(np.r_[left, right], np.array([0, len(left), len(left) + len(right)]))
        words = min(map(len, both)) // 8
        folded = [np.bitwise_xor.reduce(np.frombuffer(each, np.uint64).reshape(-1, words)) for each in both]
        assert np.bitwise_count(folded[0] ^ folded[1]).sum() <= len(np.setxor1d(left, right))


@pytest.mark.parametrize("ranges", [1, 4])
def test_fingerprints(spark, ranges):
    texts = [*ODD_TEXTS, " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[::-1])]
    rows = {row.doc_id: row for row in fingerprints.compare_neighbours(frame(spark, texts), ranges=ranges).collect()}
    assert len(rows) == len(texts)
    prints = collections.defaultdict(set)
    for i, text in edited(texts):
        assert rows[i].edited_sha256 == hashlib.sha256(text.encode()).hexdigest()
        prints[texts[i] or ""].add(rows[i].fingerprint)
        prints[text].add(rows[i].edited_fingerprint)
    assert all(len(same) == 1 for same in prints.values())
    last = len(texts) - 1
    assert rows[last].near_edited > 0.55 and rows[last].near_next < 0.1
    assert rows[last - 1].near_next == 1.0


def test_equal_middles_count_as_likeness():
    def mark(text):
        return fingerprints.fingerprint(len(text), fingerprints.Prefixes(text).sums.__getitem__)

    text = " ".join(WORDS)
    spread = " ".join("new" if i % 80 == 40 else word for i, word in enumerate(WORDS))
    for near in ("X" + text[1:-1] + "Y", "moved " * 20 + text[:-1], spread, text[900:] + text[:900]):
        assert fingerprints.likeness(mark(text), mark(near)) > 0.7
    assert fingerprints.likeness(mark(text), mark(" ".join(WORDS[::-1]))) < 0.1
    assert fingerprints.likeness(mark("x" * 5000), mark("y" + "x" * 4998 + "y")) > 0.9


def test_fingerprints_of_lone_and_no_documents(spark):
    lone = fingerprints.compare_neighbours(frame(spark, ["abcdef"])).collect()
    assert [row.edited_sha256 for row in lone] == [hashlib.sha256(b"abcdab").hexdigest()]
    assert fingerprints.compare_neighbours(frame(spark, [])).collect() == []


def test_fingerprints_of_documents_without_ids(spark):
    rows = spark.createDataFrame([(2, "abcdef"), (None, "ghijkl"), (1, "mnopqr"), (None, "stuvwx")], "doc_id long, text string")
    found = {row.edited_sha256 for row in fingerprints.compare_neighbours(rows).collect()}
    assert found == {hashlib.sha256(text.encode()).hexdigest() for text in ("abcdmn", "mnopgh", "ghijst", "stuvab")}


# Addresses and numbers below are made up for the test.
PERSONAL = [
    "a@b.c_d@e.f x@y ..@a.b.c. a@b@c.d", "1.2.3.4.5.6.7.8.9 256.1.1.1 001.02.3.255 1.2.3", "4111 1111 1111 1111-4 4111-1111-1111-1111 12  34",
    "+1 (555) 123-4567. +55 11 99999-9999 ++49 30 1234567890 +1", "é🙂 a@b.co +1234567890123456 +12345678901", "5500 0000 0000 0004+5500000000000004",
]


def spans_of(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for number, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {"email": True, "ip": kind == "ip" and all(int(part) < 256 for part in match[0].split(".")),
                     "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if valid[kind]:
                yield match.start(), number, match.end(), match[0]


def test_personal_data_equals_plain_search(spark):
    texts = [*ODD_TEXTS, *PERSONAL]
    for row in personal_data.find_personal_data(frame(spark, texts)).collect():
        assert [tuple(span) for span in row.spans] == sorted(spans_of(texts[row.doc_id] or ""))


def test_words_that_reveal_a_value_are_generalised(spark):
    beside = [f"{word} writes Bergmann <jb@corp.example> about {word}" for word in ("apples", "pears", "plums", "cherries", "grapes", "melons")]
    texts = [*beside, "Only bergmann knows", None, "nobody writes about this", *["she writes about it"] * 40]
    cleaned = {row.doc_id: row.text for row in personal_data.remove_personal_data(frame(spark, texts)).collect()}
    assert cleaned[0] == "apples writes <TERM> <<EMAIL>> about apples"
    assert cleaned[6] == "Only <TERM> knows"
    assert cleaned[7] is None and cleaned[8] == texts[8]


def test_words_of_rare_values_are_generalised(spark):
    # The name and the address are made up for the test.
    far = "Ask Bergmann for it. " + "She writes about it. " * 20 + "Mail: jb@corp.example"
    texts = [far, *[f"she writes about it, {i}: mail, or ask for it" for i in range(60)]]
    cleaned = {row.doc_id: row.text for row in personal_data.remove_personal_data(frame(spark, texts)).collect()}
    assert cleaned[0] == far.replace("Bergmann", "<TERM>").replace("jb@corp.example", "<EMAIL>")
    assert all(cleaned[i] == texts[i] for i in range(1, 61))


def test_words_are_found_in_copies(spark):
    # The name and the address are made up for the test.
    beside = [f"{word} writes Bergmann <jb@corp.example>" for word in ("apples", "pears", "plums", "cherries", "grapes", "melons")]
    texts = [*beside, *beside, "Only bergmann knows", *["she writes about it"] * 42]
    cleaned = {row.doc_id: row.text for row in personal_data.remove_personal_data(frame(spark, texts)).collect()}
    assert all("<TERM> <<EMAIL>>" in cleaned[i] for i in range(12)) and cleaned[12] == "Only <TERM> knows"


def test_names_are_chosen_by_the_share_of_their_documents_with_the_value(spark):
    # The names and addresses are made up for the test.
    random = np.random.Generator(np.random.PCG64(4))
    names = ["Ana", "Bergmann", "Dupont", "Silva", "Oliveira", "Novák"]
    for unrelated in (0, 500):
        texts = []
        for _ in range(60):
            name, value = random.integers(0, 6, 2)
            address = f" Mail m{value}@x.example." if random.random() < 0.6 else ""
            texts.append(f"We asked {names[name if random.random() < 0.3 else value]} for it.{address}")
        texts += [None, "", "We asked Li for it."]
        holders = {name: [i for i, text in enumerate(texts) if text and f" {name} " in text] for name in names}
        values = {i: re.findall(r"\S+@x\.example", text or "") for i, text in enumerate(texts)}
        chosen = set()
        for name, rows in holders.items():
            joint = collections.Counter(value for i in rows for value in values[i])
            if joint and max(joint.values()) / (len(rows) + 1) >= 0.5:
                chosen.add(name)
        assert 0 < len(chosen) < len(names)
        texts += ["Nothing of this kind is in here."] * unrelated
        found = personal_data.find_personal_data(frame(spark, texts)).collect()
        assert {span.value for row in found for span in row.spans if span.kind == 4} == chosen


def test_a_text_with_many_addresses(spark):
    # The addresses are made up for the test.
    text = " ".join(f"write to u{i}@x.example," for i in range(10_000))
    rows = [(1, text, "kept", 2), (None, "x é@a.b y@c.de", "a", 3), (None, None, "b", 4), (1, "", "c", 5), (1, "", "c", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row_id string, names int")
    cleaned = [tuple(row) for row in personal_data.remove_personal_data(documents).collect()]
    expected = [(1, "write to <EMAIL>, " * 9999 + "write to <EMAIL>,", "kept", 2), (None, "x é@a.b <EMAIL>", "a", 3), *rows[2:]]
    assert sorted(cleaned, key=str) == sorted(expected, key=str)


def test_quality_on_unseen_texts(spark):
    good = [" ".join(WORDS[(i * 7 + j * 13) % 400] for j in range(40)) + "." for i in range(120)]
    bad = [" ".join(f"{WORDS[(i * 5 + j * 11) % 400].upper()}!!" for j in range(40)) for i in range(120)]
    table = quality.fit([*((text, 1) for text in good[:80]), *((text, 0) for text in bad[:80])])
    texts = [*good[80:], *bad[80:], None, ""]
    scores = {row.doc_id: row.score for row in quality.score_texts(frame(spark, texts), table).collect()}
    right = sum((scores[i] >= 0.5) == (i < 40) for i in range(80))
    assert right >= 76
    assert scores[80] == scores[81] and all(0 <= score <= 1 for score in scores.values())


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="content"><h2>Title</h2><p>First &amp; more&nbsp;text,<br>long enough.<p>Second one.<aside>Related</aside><ul><li>one</li><li>two</li></ul>
<script>var t="</p>";</script><form><p>Sign up.</p><input></form></div><div id="cookie-notice">We use cookies.</div>
<section class="comments"><p>I like this, said a reader.</p></section><footer>(c)</footer></body></html>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(0, "u", PAGE), (1, None, None), (2, "u", ""), (3, "u", "plain text"), (4, "u", "<p>a<!-- no")], "page_id long, url string, html string")
    texts = {row.page_id: row.text for row in page_text.extract_pages(pages).collect()}
    assert texts == {0: "Title\nFirst & more text, long enough.\nSecond one.\none\ntwo", 1: "", 2: "", 3: "plain text", 4: "a"}


@pytest.mark.parametrize("outer", ["<body class='has-sidebar'>", "<body class=no-sidebar>", "<body><div class='page sidebar'>", "<body><div class='elementor-widget-container'>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_of_the_layout_do_not_drop_the_text(outer, tag):
    body = ["A first paragraph that is long enough to be read as a text, with a full stop.", "And a second one, which goes on for about as long as the first did."]
    title = "<div class='entry-header'><h1>Title</h1></div>"
    page = f"<html>{outer}<{tag}>{title}<p>{body[0]}<p>{body[1]}</{tag}><div class='share-buttons'><a href=/>Share</a></div><div class=ad>Buy now.</div>"
    assert page_text.main_text(page).split("\n")[-2:] == body
    assert tag == "div" or page_text.main_text(page).startswith("Title")


def test_minimum_cut_is_least():
    random = np.random.Generator(np.random.PCG64(3))
    for _ in range(60):
        leanings = random.integers(-4, 5, 7).astype(float).tolist()
        edges = [(i, i + 1, 1.5) for i in range(6)] + [(0, 3, 0.75), (2, 6, 0.75)]

        def cost(labels):
            denied = sum(abs(x) for x, label in zip(leanings, labels) if x and (x > 0) != bool(label))
            return denied + sum(weight for a, b, weight in edges if bool(labels[a]) != bool(labels[b]))

        least = min(cost([code >> i & 1 for i in range(7)]) for code in range(128))
        assert abs(cost(page_text.minimum_cut(leanings, edges)) - least) < 1e-6


def test_empty_tables(spark):
    none = frame(spark, [])
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert repeated_passages.cut_repeated_passages(none).count() == 0
    assert shingle_join.join_similar(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality.score_texts(none, quality.fit([])).count() == 0


LONG = "The story goes on for a while here, with all that was said and done on the day. " * 2
AROUND = f"<nav><a href=/>Home</a></nav><article><p>{LONG}</p>%s<p>{LONG}</p></article><footer>Imprint</footer>"


@pytest.mark.parametrize(("markup", "kept"), [
    ("<p class='search results'>Searching for oil took the crew four years.</p>", ["Searching for oil took the crew four years."]),
    ("<p class=social>Social housing is scarce in the city this year.</p>", ["Social housing is scarce in the city this year."]),
    ('<p title="x>A forgotten quote and "quoted" words.</p>', ['A forgotten quote and "quoted" words.']),
    ("<p>Press <button>Go</button> or pick <select><option>a</select> now.</p>", ["Press or pick now."]),
    (f"<div class=reader-responses><p>I liked this.</p><p>{LONG}</p></div>", []),
    ("<ul><li>milk<li>eggs<li>flour<li>oil</ul>", ["milk", "eggs", "flour", "oil"]),
    ("<p class=ad>Buy now.</p>", []),
])
def test_blocks_within_an_article(markup, kept):
    assert page_text.main_text(AROUND % markup).split("\n")[1:-1] == kept


def test_minimum_cut_corrects_single_blocks():
    """A linked line alone leans to boilerplate: within a story it stays, in a list of links it goes."""
    line = "<p><a href=/x>A line with a link</a></p>"
    block = page_text.read_blocks(AROUND % line)[2]
    assert page_text.leaning(block, True, {}) < 0
    assert "A line with a link" in page_text.main_text(AROUND % line)
    assert "A line with a link" not in page_text.main_text(AROUND % (line * 4))


@pytest.mark.parametrize("markup", ["<a ", '<a b="', "<select>", "<!-", "<p>Some words.<p><a href=x>k</a>"])
def test_broken_markup_takes_linear_time(markup):
    start = time.monotonic()
    page_text.main_text(markup * (2_000_000 // len(markup)))
    assert time.monotonic() - start < 20


def test_decoding_needs_no_encoder():
    codec = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = np.array([codec.tokens.index(token) for token in (b"a", b" b", b"a")])
    assert codec.decode(ids).tobytes() == b"a ba"
    assert "_processor" not in vars(codec)
    assert codec.encode(pa.array(["a b"]))[0].tolist() == ids[:2].tolist()
