"""Token counts, filter audits and spelling variants against plain rewritings of their rules. All texts are made up."""

import collections
import itertools
import random
import re

from pricelake.llm import filter_audit, spelling, token_counts
from pricelake.llm.tokens import tokenizer_file


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    random.seed(5)
    parts = [" ", "  ", "\n", "'", "'s", "'re", "'ll", "l", "e", " the", "ing", "123", "!?", "ção", "́", "İ", "中", "😀", "\x85", "\x1c", "²", "<|endoftext|>", "<|"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(3000)]
    texts += ["a" * 3000, " " * 777, "ab" * 20_000, "".join(random.choices("aehst", k=50_000)), None, "", "x  "]
    rows = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, n_tokens string").repartition(3)
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {row.doc_id: row for row in token_counts.count_tokens(rows, path).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)
        assert found[i].n_bytes == len((text or "").encode())


def test_token_counter_starts_afresh_when_its_states_are_full(spark, monkeypatch):
    import pyarrow as pa

    random.seed(6)
    texts = ["".join(random.choices("abcdehinorst ", k=500)) for _ in range(40)] + ["".join(random.choices("aehst", k=5000))]
    path = tokenizer_file("byte_bpe_50k.json")
    expected = token_counts.TokenCounter(path).count(pa.array(texts))
    monkeypatch.setattr(token_counts, "MAX_STATES", 300)
    assert token_counts.TokenCounter(path).count(pa.array(texts)).tolist() == expected.tolist()


def test_token_counts_of_an_empty_table_and_null_ids(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty, path).collect() == []
    twice = spark.createDataFrame([(None, "one two")] * 2, "doc_id long, text string")
    assert [tuple(row) for row in token_counts.count_tokens(twice, path).collect()] == [(None, 7, 2)] * 2


def _fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": earlier,
    }


def test_filter_audit_equals_applying_the_filters(spark):
    random.seed(7)
    rows = []
    for i in range(400):
        words = [random.choice(["tide", "Harbour", "rope", "#", "NET", *map(str, range(60))]) for _ in range(random.choice([0, 20, 55, 80]))]
        rows.append((i, " ".join(words) if i % 7 else random.choice(["", None, "same"]), random.choice(["a", "b", None]), "x"))
    rows += [(i, "many copies of one text", "a", "x") for i in range(500, 900)]
    labels = [(i, i % 3 == 0 and 1 or 0, i % 5 == 0 and 1 or None) for i in range(0, 900, 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(documents, marks).collect()}

    first = {}
    for i, text, *_ in rows:
        first.setdefault(text or "", i)
    known = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    parts = collections.defaultdict(list)
    for i, text, source, _ in rows:
        parts[source or ""].append((_fails(text or "", first[text or ""] != i), known.get(i, (False, False))))
    expected = {}
    for part, members in parts.items():
        removed_by = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if m[0][name]]
                left = [m for m in left if not m[0][name]]
                removed_by[name] += len(removed)
                fails = [m for m in members if m[0][name]]
                alone = sum(sum(m[0].values()) == 1 for m in fails)
                good, toxic = (sum(m[1][k] for m in removed) for k in (0, 1))
                expected[part, "".join(order), step] = [len(left), len(removed), len(fails) - len(removed), alone, good, toxic]
        for key in expected:
            if key[0] == part:
                expected[key].append(removed_by[key[1][key[2] - 1]])
    assert found == {key: tuple(value) for key, value in expected.items()}


def test_filter_audit_with_null_and_repeated_ids(spark):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(1, "t", "s"), (1, "t", "s"), (None, "t", "s"), (2, "t", "s")], schema)
    step = filter_audit.audit_filters(rows, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (step.kept, step.removed, step.good_lost) == (2, 2, 0)
    last = filter_audit.audit_filters(rows, labels).where("filter_order = 'EABCD' and step = 2").first()
    assert (last.removed, last.good_lost, last.toxic_lost) == (2, 2, 2)
    assert filter_audit.audit_filters(rows.limit(0), labels).collect() == []


def test_level_swaps_reach_every_order():
    order, seen = "ABCDE", {"ABCDE"}
    for level in filter_audit.swaps(5):
        order = order[:level] + order[level + 1] + order[level] + order[level + 2 :]
        seen.add(order)
    assert len(seen) == 120 == 1 + len(list(filter_audit.swaps(5)))


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    random.seed(8)
    stems = ["harbour", "günstig", "aaaaaa", "abcabc", "tides", "tide", "fishing", "x" * 4000]
    uses = []
    for stem in stems:
        for _ in range(60):
            word = stem
            for _ in range(random.choice([0, 0, 0, 1, 1, 2])):
                at = random.randrange(min(len(word), 9))
                word = word[:at] + random.choice(["", "a", "ß", "é"]) + word[at + random.choice([0, 1]) :]
            uses += [word] * random.choice([1, 3, 3, 8])
    texts = [(i, " ".join(uses[i : i + 40]).upper() if i % 80 else "; ".join(uses[i : i + 40]), "x") for i in range(0, len(uses), 40)]
    # Upper case turns ß into SS and accents into other letters, which the rule keeps; so words are counted from the texts.
    documents = spark.createDataFrame([*texts, (None, None, None)], "doc_id long, text string, word string")
    found = {tuple(row) for row in spelling.group_variants(spelling.word_uses(documents)).collect()}

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = collections.Counter(word.translate(lower) for _, text, _ in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if _near(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    expected = set()
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, words[word], len(near[word]), words.get(form[word])))
    assert found == expected
    assert any(word != root and form[word] != root for word, _, root, *_ in expected)


def test_spelling_variants_of_an_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.word_uses(documents)).collect() == []
