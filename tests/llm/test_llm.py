"""Operators on training data against brute force, on small made-up rows.

Every text, conversation and page here is made up for the tests, insults,
control strings and broken markup included.
"""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktide.llm import (
    chat,
    decontaminate,
    html_text,
    licenses,
    lines,
    neardup,
    packing,
    quality,
    token_files,
    toxicity,
)
from clicktide.llm.dom import blocks, parse
from clicktide.llm.encoding import TextEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, n_chars long, node string, hit long"
WORDS = [f"{a}{b}" for a in "ka lo mi ne tu ras vel dor".split() for b in "pa ri so ten gul".split()]


def frame(spark, texts):
    """Documents 0, 1, ... with further columns, two of which share names with columns that operators make."""
    rows = [(i, t, None if t is None else len(t), f"n{i}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(n))


ODD = [None, "", " \n\t ", "a", "é́ x", prose(1, 30_000), prose(2, 60), prose(2, 60)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        data = f.read()
    plain = Tokenizer.from_str(data)
    plain.encode_special_tokens = True
    texts = ["", " a", "a  b ", "a\n b", "don't it's", "x　 y", "Foo.\nBar, baz!", "1 2 3²", "<|endoftext|> a", prose(3, 500)]
    encoder = TextEncoder(data, max_words=50)
    for _ in range(2):
        assert encoder.encode_bytes(texts) == [
            np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)
        ]


def test_encoder_asks_the_model_alone_for_new_words(monkeypatch):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), max_words=400)
    chance, whole = random.Random(5), []
    words = ["".join(chance.choices("aeioustrnÉü", k=9)) for _ in range(1_000)]  # letters made up for the test
    encode = encoder._words.encode
    expected = [encode(" ".join(words[i : i + 50])) for i in range(0, 1_000, 50)]
    monkeypatch.setattr(encoder._words, "encode", lambda text: whole.append(text) or encode(text))
    assert encoder.encode_bytes([" ".join(words[i : i + 50]) for i in range(0, 1_000, 50)]) == expected
    assert whole == words[::50]  # a text's first word only


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_remembers_words_without_their_marks(name):
    with open(tokenizer_path(name), encoding="utf-8") as f:
        data = f.read()
    plain = Tokenizer.from_str(data)
    plain.encode_special_tokens = True
    words = [a + b + c for a in ("Stan", "ré", "or") for b in ("ti", "OU", "ch") for c in ("ed", "ble", "ß", "ÿn")]
    marked = " ".join(w + mark for w in words for mark in ("", ",", ".", "!!", ".\nThe"))
    # Marks beside spaces, marks and other symbols, and control characters, made up for the test.
    odd = ["a , b", "a .b c", "x,, y", "(a), b", "\"a.\" b", ", a", "\na b", "a,\n\nb", "a\n b", "a \x01, b", "\x02a b.", "e\u0301, b",
           "1,5 2.\n3", "a.b@c.de f", "слово, ещё. 文,字", "a,\tb c", "a\r\nb", "İ, ŉ. Dž", "don't, 'S.", "."]
    texts = [marked, *odd, None, ""]
    encoder = TextEncoder(data)
    assert encoder.encode_bytes(texts) == [
        np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)
    ]
    encoder = TextEncoder(data)
    encoder.encode_bytes([" ".join(w + mark for w in words for mark in ("", ",", ".", ".\nThe"))])
    assert len(encoder._words) < 2 * len(words)


def test_quality_measures_and_order(spark):
    line = "one two three four five six seven eight"
    texts = [*ODD, f"{line}\n{line}\n\nnine", prose(4, 40).replace(" ", "### ")]
    got = {r.doc_id: r for r in quality.judge(frame(spark, texts)).collect()}
    assert (got[8].n_words, got[8].n_dup_lines, got[8].n_repeat_words, got[8].base_failed) == (17, 1, 16, True)
    assert got[9].n_symbols == 39 * 3 and got[9].failed_rule == "symbols"
    assert [got[i].kept for i in range(8)] == [False] * 5 + [True] * 3
    kept = quality.keep_good(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 7] and kept.columns == frame(spark, []).columns
    assert quality.judge(frame(spark, [])).count() == 0


def test_repeated_passages_go_from_later_documents(spark):
    passage = "\n".join(prose(i, 20) for i in (11, 12, 13))
    short = prose(14, 30)
    texts = [*ODD[:5], f"first\n{passage}\nend", f"{short}\n{passage}\nlast", passage, f"{short}\nother"]
    got = {r.doc_id: (r.text, r.n_chars) for r in lines.remove_repeated(frame(spark, texts)).collect()}
    left = f"{short}\nlast"
    assert got == {i: (t, t and len(t)) for i, t in enumerate(texts) if i not in (6, 7)} | {1: ("", 0), 6: (left, len(left))}
    assert lines.remove_repeated(frame(spark, [])).count() == 0


def test_long_repeated_texts_take_linear_time(spark):
    text = "\n".join(prose(i, 8) for i in range(20_000))
    began = time.monotonic()
    got = lines.remove_repeated(frame(spark, [text, f"own line\n{text}", "other"])).collect()
    assert {r.doc_id: r.text for r in got} == {0: text, 1: "own line", 2: "other"}
    assert time.monotonic() - began < 60


def test_white_space_does_not_count_as_words(spark):
    closing = "\n".join(" " * (8 * k) + "}" for k in range(6, 0, -1))
    table = "\n".join("\t".join(prose(20 + k, 30).split()) for k in range(2))
    texts = [f"one\n{closing}\n{table}", f"two\n{closing}\nend", f"three\n{table}\nend"]
    got = {r.doc_id: r.text for r in lines.remove_repeated(frame(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: "three\nend"}


def test_near_duplicates(spark):
    base = prose(21, 300).split()
    near = base[:100] + ["changed"] + base[101:]
    far = [w if i % 8 else "other" for i, w in enumerate(base)]
    texts = [*ODD, " ".join(base), " ".join(near), " ".join(far), " ".join(base), *[" ".join([*base, str(i)]) for i in range(40)]]
    got = {r.doc_id: r.group_id for r in neardup.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: i for i in range(7)} | {7: 6, 8: 8, 9: 8, 10: 10, 11: 8} | {i: 8 for i in range(12, 52)}
    assert neardup.keep_one_of_each(frame(spark, texts)).count() == 9
    assert neardup.near_duplicates(frame(spark, [])).count() == 0


def test_copies_alike_only_through_their_original_are_one_group(spark):
    chance = random.Random(8)
    original = prose(8, 230).split()
    texts = [" ".join(original)]
    for i in range(200):
        copy = original[:]
        for at in chance.sample(range(len(copy)), 4):
            copy[at] = f"changed{i}x{at}"
        texts.append(" ".join(copy))
    found = neardup.near_duplicates(frame(spark, texts)).select("doc_id", "group_id").collect()
    assert len(found) == len(texts) and {r["group_id"] for r in found} == {0}


def test_alignment_equals_dynamic_programming():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            left = 0
            for j, y in enumerate(b):
                left, row[j + 1] = row[j + 1], left + 1 if x == y else max(row[j + 1], row[j])
        return row[-1]

    chance = random.Random(7)
    for _ in range(500):
        a = [chance.randrange(30) for _ in range(chance.randint(1, 50))]
        b = [x for x in a if chance.random() > 0.05] + [chance.randrange(30)] * chance.randint(0, 3) or [1]
        n = longest(a, b)
        want = n / (len(a) + len(b) - n)
        found = neardup.similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert found == pytest.approx(want) if want >= 0.8 else found < 0.8


def test_benchmark_passages_are_found_and_removed(spark):
    item, short = prose(31, 25), "Only three words"
    bench = spark.createDataFrame([(7, item), (70, item), (8, short), (9, None)], "item_id long, text string")
    inside = " ".join(item.split()[5:17])
    texts = [*ODD, f"Before, {inside.upper()} after", "only THREE, words!", " ".join(item.split()[:9])]
    for max_words in (5_000_000, 20):
        found = {r.doc_id: r for r in decontaminate.find_items(frame(spark, texts), bench, max_words=max_words).collect()}
        assert found[8].items == ["7", "70"] and found[8].hit == [1, 13] and found[8].n_words == 14
        assert found[9].items == ["8"] and not found[10].items and not any(found[i].items for i in range(8))
    clean = {r.doc_id: r.text for r in decontaminate.remove_items(frame(spark, texts), bench).collect()}
    assert clean == dict(enumerate(texts[:8])) | {8: "Before,  after", 10: texts[10]}


def test_packing_keeps_every_token_in_order(spark):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(frame(spark, ODD).coalesce(1), path, length=256, block_sequences=4).collect()
    plain = Tokenizer.from_file(path)
    whole, fill = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.start == len(whole.get(r.doc_id, b"")) // 4 and r.offset == fill[r.sequence_id]
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
        fill[r.sequence_id] += len(r.ids) // 4
    for i, text in enumerate(ODD):
        assert np.frombuffer(whole[i], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    assert max(fill.values()) <= 256 and sum(fill.values()) > 0.9 * 256 * len(fill)


def test_cuts_cost_the_least():
    chance = random.Random(3)
    for _ in range(100):
        places = np.cumsum([chance.randint(1, 9) for _ in range(12)])
        penalty = np.array([chance.choice([0.0, 2.0, 5.0]) for _ in places])
        cost = {0: 0.0}
        for p, extra in zip(places.tolist(), penalty.tolist()):
            cost[p] = min(c + 20 - (p - q) + extra for q, c in cost.items() if p - q <= 20)
        cuts = packing.best_cuts(places, penalty, 20, final=True)
        extra = dict(zip(places.tolist(), penalty.tolist()))
        assert sum(20 - (b - a) + extra[b] for a, b in zip([0, *cuts], cuts)) == cost[places[-1]]


def test_token_files_give_every_document_back(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_tokens(frame(spark, ODD).repartition(3), str(tmp_path / "t"), path)
    start = 0
    for r in sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect()):
        ids = [*plain.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    assert token_files.read_document(spark, str(tmp_path / "t"), 3).tolist() == [plain.encode("a").ids[0], 2]
    assert token_files.read_document(spark, str(tmp_path / "t"), 99) is None
    token_files.write_tokens(frame(spark, []), str(tmp_path / "none"), path)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_chat_turns_come_back(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "", None, "a\nb", "<|<\\\\||>"]
    assert [chat.unescape(chat.escape(t or "")) for t in texts] == [t or "" for t in texts]
    rows = [(1, i, "assistant" if i % 2 else "us\ner%", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.formatted_digests(turns).first()
    said = "".join(t or "" for t in texts[1::2])
    every = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in rows)
    assert (got.n_turns, got.loss_chars) == (6, len(said))
    assert got.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_attachments_become_placeholders():
    parts = [
        {"type": "text", "text": "see <|image_0|>", "ref": None, "units": None},
        {"type": "image", "text": None, "ref": "cat.png", "units": 3},
        {"type": "audio", "text": None, "ref": "purr.ogg", "units": None},
    ]
    text, start, end, attached = chat.format_turn("user", parts)
    assert text[start:end] == "see <\\|image_0|><|image_0|><|audio_1|>"
    assert attached == [{"kind": "image", "ref": "cat.png", "tokens": 768}, {"kind": "audio", "ref": "purr.ogg", "tokens": 25}]


def test_parts_without_a_known_type_are_text():
    parts = [None, {"type": None, "text": "a", "ref": None, "units": None}, {"type": "video", "text": None, "ref": "v", "units": 1}]
    assert chat.format_turn("user", parts)[0] == "<|im_start|>user\na<|im_end|>\n"


def test_license_notices():
    text = "Intro. Licensed under the\nApache License, version 2.0 by us. All rights reserved. A driving license."
    found = licenses.notices(text)
    assert [(n["license"], text[n["start"] : n["end"]]) for n in found] == [
        ("Apache-2.0", "Licensed under the\nApache License, version 2.0"),
        ("all-rights-reserved", "All rights reserved"),
    ]
    assert licenses.align(list("xabcyde"), list("abcde")) == [(1, 0), (2, 1), (3, 2), (5, 3), (6, 4)]
    assert licenses.notices("") == []


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("Released under the BSD License", "BSD"),
        ("Released under the BSD 3-Clause License", "BSD-3-Clause"),
        ("Licensed under the Mozilla Public License, Version 2.0", "MPL-2.0"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.0.", "GPL-3.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under the GNU Free Documentation License, version 3.", None),
        ("Licensed under the Example License, Version 2.0", None),
    ],
)
def test_licenses_with_like_notices_are_told_apart(text, license):
    assert [n["license"] for n in licenses.notices(f"Some words. {text}")] == ([license] if license else [])


def test_notices_side_by_side():
    text = "Licensed under the Apache License, Version 2.0. Released under the MIT License. Licensed under CC BY 4.0."
    assert [n["license"] for n in licenses.notices(text)] == ["Apache-2.0", "MIT", "CC-BY-4.0"]


def test_toxic_texts_of_held_out_rows(spark):
    chance = random.Random(9)
    texts = []
    for i in range(400):
        toxic = i % 4 == 0
        insult = chance.choice(["zorkhead", "zorkface", "z0rkish", "zоrk"]) if toxic else chance.choice(WORDS)
        texts.append(f"{prose(i, 30)} {insult} {prose(i + 1000, 20)}")
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all((scored[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert scored[400] == scored[401] < 0.3
    assert toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).where("score < 0.01").count() == 402


def test_main_text_of_pages(spark):
    def page(i, body, around):
        return f"<html><head><title>T{i}</title></head><body><nav><a href='/'>Home</a></nav>{body}{around}<footer>(c)</footer></body>"

    pages = []
    for i in range(60):
        paragraphs = "".join(f"<p>{prose(100 * i + k, 40)}" for k in range(3))
        pages.append((i, "u", page(i, f"<article><h1>Head &amp; {i}</h1>{paragraphs}</article>", "<div class=ad>Buy</div>")))
    text = prose(5, 60)
    other = page(60, f"<div class='post-content'><h2>New</h2><p>{text}<br>end</p></div>", "<div id=comments><p>Nice one</p></div>")
    df = spark.createDataFrame([*pages, (60, "u", other), (61, "u", None), (62, None, "<p")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(df, html_text.learn(df)).collect()}
    for i in range(60):
        assert got[i] == "\n".join([f"Head & {i}", *(prose(100 * i + k, 40) for k in range(3))])
    assert got[60] == f"New\n{text} end" and got[61] == ""


def test_main_text_of_pages_without_marks(spark):
    def page(i):
        menu = "".join(f"<li><a href='/{k}'>{prose(k, 2)}</a></li>" for k in range(5))
        body = "".join(f"<p>{prose(100 * i + k, 40)}</p>" for k in range(3))
        return f"<body><div class=menu><ul>{menu}</ul></div><div class=content>{body}</div><div class=footer>(c) Us</div></body>"

    df = spark.createDataFrame([(i, "u", page(i)) for i in range(40)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(df, html_text.learn(df)).collect()}
    assert got == {i: "\n".join(prose(100 * i + k, 40) for k in range(3)) for i in range(40)}


def test_rare_marked_pages_are_learned_from(spark, monkeypatch):
    pages = [(f"<div>{prose(i, 30)}</div>",) for i in range(400)] + [(f"<article><p>{prose(9, 30)}</p></article>",)]
    seen = []
    monkeypatch.setattr(html_text, "name_evidence", lambda found, answers: seen.extend(found) or {})
    html_text.learn(spark.createDataFrame(pages, "html string"), sample_pages=5)
    assert any("<article>" in e.names for page in seen for e in page.elements)
    assert not any(prose(0, 30) in run[1] for page in seen for run in page.runs)


@pytest.mark.parametrize("piece", ["<a", "<a ", "<script", "<!", '<a ="', "</b>", "<a href='x"])
def test_unclosed_tags_take_linear_time(piece):
    began = time.process_time()
    parse(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 10


def test_parts_of_an_article_stay(spark):
    def page(i, extra=""):
        menu = "".join(f'<li><a href="/{k}">{prose(k, 2)}</a></li>' for k in range(5))
        body = "".join(f"<p>{prose(100 * i + k, 40)}</p>{extra if k == 1 else ''}" for k in range(4))
        comments = f'<section id="comments"><p>{prose(i + 7, 12)}</p></section>'
        return f"<html><body><nav><ul>{menu}</ul></nav><article><h1>{prose(i, 5)}</h1>{body}</article>{comments}</body></html>"

    model = html_text.learn(spark.createDataFrame([(i, "u", page(i)) for i in range(60)], "page_id long, url string, html string"))
    extras = {
        '<h2 id="related">Ends</h2>': "Ends",
        '<ul><li><a href="/a">First one</a></li><li><a href="/b">Next</a></li></ul>': "First one\nNext",
        '<table id="links"><tr><td>Sum</td><td>9</td></tr></table>': "Sum 9",
    }
    rows = [(i, None, page(70 + i, extra)) for i, extra in enumerate(extras)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model).orderBy("page_id").collect()
    for i, (r, text) in enumerate(zip(found, extras.values())):
        want = [prose(70 + i, 5)] + [prose(100 * (70 + i) + k, 40) for k in range(4)]
        assert r.text == "\n".join([*want[:3], text, *want[3:]])


def test_blocks_of_broken_markup():
    page = parse("<ul><li>a<li>b <b>c</b></ul><script>'</p>'</script>x &lt; y<!-- z --><p>q<p>r")
    assert blocks(page, [True] * len(page.elements)) == "a\nb c\nx < y\nq\nr"


def test_operators_take_the_odd_tables(spark, odd_dir):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables here")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    n = docs.count()
    assert neardup.near_duplicates(docs).count() == quality.judge(docs).count() == n
    assert sum(r.n for r in chat.formatted_digests(spark.read.parquet(f"{odd_dir}/conversations.parquet")).selectExpr("n_turns as n").collect()) == (
        spark.read.parquet(f"{odd_dir}/conversations.parquet").count()
    )
