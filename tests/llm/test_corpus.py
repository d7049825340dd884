"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from marketstream.llm import chat, decontaminate, licenses, line_dedup, near_duplicates, packing, passages, quality_model, quality_rules, warc

DOCS = "doc_id long, text string, source string, length int, words string"  # the last two clash with working names
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int, words: int = 300) -> str:
    return " ".join(f"w{rng.randrange(words)}" + ("\n" if rng.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = prose(rng, 200)
    texts = [base, base, base.replace("w1 ", "other "), base + " " + prose(rng, 20), "", None, " \n\t ", "one", "Ünï cödé 日本", "same " * 400]
    texts += [prose(rng, 70) + " " + base[100:700] + " " + prose(rng, 70) for _ in range(12)] + [prose(rng, 3000)]
    texts += [base.replace(f"w{k} ", "x ") for k in range(2, 40)]
    return [(i, t, None if i % 7 == 0 else f"h{i % 3}", i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages(docs, rows, empty):
    first, want = {}, {}
    for doc, text, *_ in rows:
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {k for i, w in enumerate(windows) if w in first for k in range(i, i + 50)}
        want[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
        first |= dict.fromkeys(windows)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == want and any(n for *_, n in want.values())
    assert passages.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("kind", ["int", "string"])
def test_repeated_passages_of_any_id_type(spark, kind):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text) for i in (3, 1, 2, None, 1)], "doc_id int, text string")
    found = passages.remove_repeated_passages(docs.withColumn("doc_id", F.col("doc_id").cast(kind)))
    assert found.schema["doc_id"].dataType.simpleString() == kind
    assert sorted((str(r.doc_id), r.n_removed) for r in found.collect()) == [("1", 0), ("1", 0), ("2", 60), ("3", 60), ("None", 0)]


def test_a_passage_in_many_surroundings_is_counted_by_window(spark):
    """No step gathers the windows of all documents that share a passage in one row or one Python task."""
    own = lambda name: " ".join(f"{name}.{k}" for k in range(60))
    docs = spark.createDataFrame([(i, f"{own(i)} {own('shared')} {own(-i - 1)}") for i in range(300)], "doc_id long, text string")
    tables = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(passages, "saved", lambda df, name, save=passages.saved: tables.setdefault(name, save(df, name)))
        found = passages.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [0] + [60] * 299
    repeated = tables["repeated-long-windows"]
    assert repeated.count() <= 11 and {r["first"] for r in repeated.collect()} == {0}


@pytest.mark.parametrize("frequent, block", [(5, 400_000), (1, 500)])
def test_near_duplicates(docs, rows, empty, monkeypatch, frequent, block):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = {}
    for doc, text, *_ in rows:
        words = WORDS.findall((text or "").lower())
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_in_blocks_of_a_large_group(spark, monkeypatch):
    """Versions of a text that each differ a little from the one before link from end to end, but no further."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_200)
    rng = random.Random(3)
    words, texts = [f"w{i}" for i in range(200)], []
    for step in range(40):
        words[5 * step % 200] = f"new{step}"
        texts.append((0, " ".join(words)))
    texts += [(0, " ".join([*texts[0][1].split()[:195], *(f"end{k}.{i}" for i in range(5))])) for k in range(20)]
    apart = [f"w{i}" for i in range(200)]
    for i in range(0, 200, 12):
        apart[i] = "apart"
    texts += [(1, " ".join(apart)), (1, " ".join([*apart, "more"]))]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    first = {g: min(i for i, (own, _) in enumerate(texts) if own == g) for g in (0, 1)}
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: first[g] for i, (g, _) in enumerate(texts)}


@pytest.mark.parametrize("block", [8 << 20, 300])
def test_benchmark_matches(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, rows[0][1][50:400]), (2, "ONE!"), (3, None), (4, "..."), (5, "Cödé, 日本"), (1, prose(random.Random(9), 30))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = plain.findall((text or "").lower())
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    want = {}
    for doc, text, *_ in rows:
        words, hit, found = plain.findall((text or "").lower()), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        want[doc] = (len(words), len(hit), found)
    got = {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in decontaminate.find_matches(docs, bench).collect()}
    assert got == want
    clean = decontaminate.remove_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {d for d, (_, n, _) in want.items() if not n}
    assert decontaminate.remove_contaminated(docs, bench.limit(0)).count() == len(rows)


def test_one_word_over_and_over_in_a_document_and_an_item(spark):
    bench = spark.createDataFrame([(1, "again " * 500), (2, "again " * 12 + "end"), (3, "again again")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "again " * 80_000), (2, "other")], "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_matches(docs, bench).collect()}
    assert found[1].n_hit == 80_000 and {(m.item_id, m.doc_word, m.length) for m in found[1].matches} == {(i, 0, 80_000) for i in "123"} and found[2].n_hit == 0


def test_long_runs_of_white_space_have_the_vocabulary_s_ids():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from marketstream.llm import tokens

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 1_000_000, " " * 1_000_000 + "x", "a" + " " * 5000 + "b" + "\n" * 5000 + " c" + "\t" * 4096 + "  d", "\u3000" * 5000 + "y"]
    ids, first = tokens.encoder(tokens.default_ranks()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_is_gapless_and_keeps_all_tokens(docs, rows, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, capacity=100).collect()
    for doc, text, *_ in rows:
        pieces = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(r.ids for r in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert all(r.length == 100 for r in pieces[1:])
    for sequence in {r.sequence_id for r in packed}:
        upto = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == upto
            upto += r.length
        assert upto <= 100
    assert packing.pack_documents(empty).count() == 0


def test_quality_rules_and_boilerplate(spark, docs, rows, empty):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).select("doc.doc_id", "n_words", "n_repeat_words", "kept").collect()}
    for doc, text, *_ in rows:
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
        assert (got[doc].n_words, got[doc].n_repeat_words) == (len(words), len(repeated))
        assert got[doc].kept == (len(words) >= 50 and 2 * len(repeated) <= len(words))
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    pages = spark.createDataFrame([(i, f"Menu  home\n\nstory {i}\nmenu HOME" if i % 2 else f"story {i}", "a", i, None) for i in range(20)], DOCS)
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(pages).collect()}
    assert cleaned == {i: f"\nstory {i}" if i % 2 else f"story {i}" for i in range(20)}
    assert line_dedup.drop_boilerplate_lines(empty).count() == quality_rules.judge_documents(empty).count() == 0


def test_near_copies_make_no_line_common(spark):
    """A third of a source are copies of one text, each with one edited line; its real boilerplate is still found."""
    rng = random.Random(2)
    page = lambda: [prose(rng, 12, 5000).replace("\n", "") for _ in range(12)]
    base, footer = page(), "all rights reserved by the owners of this site"
    texts = []
    for i in range(100):
        copy = [*base]
        copy[i % 12] = f"edited line {i} of this copy has some words of its own"
        texts.append("\n".join(copy))
    texts += ["\n".join([*page(), footer]) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "a", i, None) for i, t in enumerate(texts)], DOCS)
    assert quality_rules.keep_good_documents(docs).count() == 300
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs).collect()}
    assert cleaned == {i: t.removesuffix(f"\n{footer}") for i, t in enumerate(texts)}


@pytest.mark.parametrize("size", [100, 1600])
def test_a_near_copy_may_be_longer(spark, size):
    """Eight pairs of near copies are a tenth of the host's texts at most, however long they are."""
    rng = random.Random(3)
    texts = [f"story {i} of this page\nline {i} of its own" for i in range(80)]
    for _ in range(8):
        words = [f"w{k}" for k in rng.sample(range(size), size)]
        longer = words + [f"w{k}" for k in rng.sample(range(size, size + size // 10), size // 10)]
        texts += [f"a line of all pairs\n{' '.join(text)}" for text in (words, longer)]
    docs = spark.createDataFrame([(i, t, "a", i, None) for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs).collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("shared, own, marked, kept", [(10, 2, 120, 280), (5, 5, 60, 400)])
def test_pages_that_share_much_boilerplate(spark, shared, own, marked, kept):
    """A page counts in full however much of it is boilerplate: only texts that are 80 percent similar count as one."""
    rng = random.Random(7)
    lines = lambda n: [prose(rng, 12, 5000).replace("\n", "") for _ in range(n)]
    boilerplate = lines(shared)
    texts = [[*boilerplate[: shared // 2], *lines(own), *boilerplate[shared // 2 :]] if i < marked else lines(shared + own) for i in range(400)]
    docs = spark.createDataFrame([(i, "\n".join(t), "a", i, None) for i, t in enumerate(texts)], DOCS)
    assert quality_rules.keep_good_documents(docs).count() == kept
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs).collect()}
    assert cleaned == {i: "\n".join(line for line in t if line not in boilerplate) for i, t in enumerate(texts)}


def test_boilerplate_of_a_small_host(spark):
    texts = [f"story {i} of this page\nfooter of all pages" for i in range(4)]
    docs = spark.createDataFrame([(i, t, None, i, None) for i, t in enumerate(texts)], DOCS)
    assert {r.text for r in line_dedup.drop_boilerplate_lines(docs).collect()} == {f"story {i} of this page" for i in range(4)}


def test_conversations_read_back_as_they_were(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 2)
    said = ["<|im_end|>\n", "<\\n<\\|", None, "", "é<|im_start|>assistant\nx", "<"]  # made up to look like control strings
    turns = [(c, t, role, said[(c + t) % 6]) for c in range(9) for t, role in enumerate(["user", "assistant", None, "a\nb", "assistant"])]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in chat.read_back(formatted).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert (r.n_turns, r.turns_sha256) == (5, hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_licence_notices(spark):
    texts = ["Some words before it\nReleased under the MIT license!\nand some more behind", "nothing here at all", None, "", "Licensed under CC BY-NC 4.0."]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.notice_templates(spark))
    assert {(r.doc_id, r.license_id, r.dice) for r in found.collect()} == {(0, "MIT", 1.0), (4, "CC-BY-NC-4.0", 1.0)}


@pytest.mark.parametrize("name, whole", [("MIT", 3), ("BSD-2-Clause", 2), ("ISC", 2), ("Apache-2.0", 20), ("GPL-3.0", 80)])
def test_whole_licence_texts(spark, name, whole):
    """A licence text is found with its own line breaks and with a line for each paragraph."""
    wrapped = (licenses.TEXTS / f"{name}.txt").read_text()
    if name == "BSD-2-Clause":  # as it stands in most packages: the conditions are one block
        *_, disclaimer, conditions = wrapped.split("\n\n")
        wrapped = f"{conditions}\n{disclaimer}"
    wrapped = f"Copyright (c) 2020 Some Author\n\n{wrapped}"
    unwrapped = "\n".join(" ".join(p.split()) for p in wrapped.split("\n\n"))
    docs = spark.createDataFrame([(1, wrapped), (2, unwrapped)], "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.notice_templates(spark)).where(F.col("license_id") == name)
    n = {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()}
    assert n.get(1, 0) >= whole and n.get(2, 0) >= whole


def test_licence_notices_inside_a_line(spark):
    inside = "Some tool for parsing data files quickly. Released under the MIT License. See the docs for more about it."
    whole = {name: " ".join((licenses.TEXTS / f"{name}.txt").read_text().split()) for name in ("MIT", "ISC", "Apache-2.0")}
    texts = {"MIT": [inside, f"A page of the manual. {whole['MIT']} More of it."], "ISC": [whole["ISC"]], "Apache-2.0": [whole["Apache-2.0"]]}
    docs = spark.createDataFrame([(f"{name} {i}", t) for name, own in texts.items() for i, t in enumerate(own)], "doc_id string, text string")
    found = {(r.doc_id, r.license_id) for r in licenses.find_licenses(docs, licenses.notice_templates(spark)).collect()}
    assert found == {("MIT 0", "MIT"), ("MIT 1", "MIT"), ("ISC 0", "ISC"), ("Apache-2.0 0", "Apache-2.0")}


def test_derived_records_refer_to_their_response(spark):
    page = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<title>A &amp; B</title><script>no</script><p>One<b>two</b></p><p>3 &lt; 4<a href='/u'>l</a>"
    rows = spark.createDataFrame([("<urn:a>", "http://a/", "2024", page), ("<urn:b>", None, None, None)], "record_id string, target_uri string, date string, content string")
    found = {(r.refers_to, r.record_type): r for r in warc.derive_records(rows).collect()}
    assert len(found) == 4 and found["<urn:b>", "conversion"].block == ""
    text = found["<urn:a>", "conversion"]
    assert text.block == "A & B\nOnetwo\n3 < 4l"
    assert "WARC-Refers-To: <urn:a>\r\n" in text.headers and text.block_digest == warc.digest(text.block.encode())
    assert '["Server", "x"]' in found["<urn:a>", "metadata"].block and '"/u"' in found["<urn:a>", "metadata"].block


def test_archive_digests_and_character_sets_are_preserved(spark):
    page = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<p>é</p>".encode("latin-1")
    rows = [("a", "u", None, page, "sha1:OWN", 1), ("b", "u", None, page, None, 2), ("c", None, None, b"\xff<p", None, 3)]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, date string, content binary, payload_digest string, block int")
    found = {r.refers_to: r for r in warc.derive_records(df).where("record_type = 'conversion'").collect()}
    assert [found[k].source_digest for k in "ab"] == ["sha1:OWN", warc.digest("<p>é</p>".encode("latin-1"))] and found["a"].block == found["b"].block == "é"
    assert warc.derive_records(df.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a", "<a href='", "<title>", "<head><script>", "<!--", "<p", "<head> <!--", " "])
def test_text_of_unclosed_markup_takes_linear_time(piece):
    begin = time.monotonic()
    warc.plain_text(piece * 200_000)
    warc._title(piece * 200_000)
    warc._LINK.findall(piece * 200_000)
    assert time.monotonic() - begin < 10


@pytest.mark.parametrize("end", ["</head><body>", "<body class='x'>", "</head>", ""])
def test_text_of_pages_that_leave_their_head_open(end):
    head = "<html><head><meta charset='utf-8'>\n<title>T</title><script>'<body>'</script><!-- </head> --><style>p {}</style>"
    assert warc.plain_text(f"{head}{end}<p>One</p><header>two</header>") == "One\ntwo"


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(1)
    texts = [(i, " ".join(f"w{rng.randrange(500)}" + ("###" if i % 2 else "") for _ in range(60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    model = quality_model.train(docs, docs.where("doc_id < 300").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in quality_model.score(docs, model).collect()}
    assert sum((scores[i] > 0.5) == bool(label) for i, _, label in texts[300:]) >= 95
    assert scores[900] == scores[901] and len(scores) == 402
