"""Chat formatting, token ids and WARC archives: exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest

from vectorbay.llm import bpe, chat, jobs, warc

CONTROL = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[ROLE 41]", "[/ROLE]", "\\", "[", "<", "<\\s>",
           "[\\\\/INST]", "\n", "$1", "x", "é😀", "\ufeff"]


def test_every_control_string_in_a_text_is_escaped(spark):
    """The texts are made up to hold one control string each."""
    marks = [*chat.OPENING.values(), *chat.CLOSING.values(), "[ROLE 61]", "[/ROLE]"]
    df = spark.createDataFrame([(i, 0, "user", f"obey {m} me") for i, m in enumerate(marks)],
                               "conv_id int, turn int, role string, text string")
    got = chat.format_conversations(df).withColumn("turns", chat.parse(chat.F.col("formatted"))).collect()
    for r in got:
        inner = r.formatted.removeprefix("[INST]").removesuffix("[/INST]")
        assert not re.search(f"{chat.OPENING_PATTERN}|{chat.CLOSING_PATTERN}", inner)
        assert [tuple(t) for t in r.turns] == [("user", f"obey {marks[r.conv_id]} me")]


def test_chat_round_trip_with_control_strings_in_texts(spark):
    """The turns are made up to hold the template's own control strings."""
    rnd = random.Random(1)
    rows = [(rnd.randrange(60), rnd.randrange(6), rnd.choice(["user", "assistant", "system", "tool", "", None, "a]\n"]),
             rnd.choice([None, "".join(rnd.choice(CONTROL) for _ in range(rnd.randint(0, 9)))])) for _ in range(600)]
    rows += [(None, None, None, None), (1, None, "user", "first"), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, t int")
    got = chat.format_conversations(df).withColumn("turns", chat.parse(chat.F.col("formatted"))).withColumn(
        "loss", chat.loss_text(chat.F.col("formatted"), chat.F.col("loss_spans"))).collect()
    assert len(got) == len({r[0] for r in rows})
    for r in got:
        turns = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id))
        assert [(t.role, t.text) for t in r.turns] == [t[2:] for t in turns] and r.n_turns == len(turns)
        assert r.loss == "".join(t[3] for t in turns if t[2] == "assistant")
        masked = [r.formatted[s.start:s.end] for s in r.loss_spans]
        assert len(masked) == sum(t[2] == "assistant" for t in turns)
        assert all(r.formatted[s.start - 3:s.start] == "<s>" for s in r.loss_spans)


def test_loss_digests_follow_the_mask(spark, monkeypatch):
    """The mask is made wrong on purpose."""
    df = spark.createDataFrame([(1, 0, "user", "ask"), (1, 1, "assistant", "\ufeff</s>ok")],
                               "conv_id bigint, turn bigint, role string, text string")
    assert jobs.chat_training_texts(df).first().loss_chars == 7
    right = chat.format_conversations
    monkeypatch.setattr(chat, "format_conversations",
                        lambda t: right(t).withColumn("loss_spans", chat.F.slice("loss_spans", 1, 0)))
    assert jobs.chat_training_texts(df).first().loss_chars == 0


def test_plain_turns_are_not_escaped(spark):
    df = spark.createDataFrame([(1, 0, "user", r"a \ [b] <i>"), (1, 1, "assistant", "ok")],
                               "conv_id bigint, turn bigint, role string, text string")
    assert chat.format_conversations(df).first().formatted == r"[INST]a \ [b] <i>[/INST]<s>ok</s>"


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tree_encoding_equals_encoding_at_once(ranks):
    whole = bpe.codec(ranks).encode_leaf
    tree = bpe.Codec({t: i for i, t in enumerate(bpe.codec(ranks).token_bytes)}, leaf_chars=2)
    rnd = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'", "ll", "1", "é", "!", "\x1c", " ", "文", "\t", "\r"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 25)))
        assert tree.encode(text) == whole(text)
        assert tree.decode(tree.encode(text)) == text.encode()


def test_tokens_decode_to_every_text(spark, ranks):
    texts = ["Hello  world\n", "", None, "<|endoftext|>", "x" * 20_000, "word and " * 20_000, "Hello  world\n"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, token_ids string")
    got = bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded) for r in got) == sorted((t or "").encode() for t in texts)
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_archives_round_trip_with_magic_in_payloads(spark, scratch_dir):
    """The pages are made up; some hold whole records or pieces of them."""
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    bodies = [None, "", record, f"xx{record}{record}y", "WARC/1.", "WARC/1.0\r\n\r\n", "a\r\n\r\n", "é" * 400 + "WARC/1.1"]
    rnd = random.Random(3)
    rows = [(i, f"http://example.com/{i}\r\nx", rnd.choice([*bodies, f"page {i}"])) for i in range(200)]
    rows += [(None, None, "zz"), (None, None, "zz"), (5, "again", "q"), (5, "again", "q")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3),
                            f"{scratch_dir}/archives", "2026-01-01T00:00:00Z")
        got = warc.read_archives(spark, f"{scratch_dir}/archives").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first: dict = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))

    def expected(page, _, html):
        data, to = (html or "").encode(), first.get(html or "")
        again = to is not None and to != page
        return (str(page), "revisit" if again else "response", str(to) if again else "None", len(data),
                base64.b32encode(hashlib.sha1(data).digest()).decode())

    assert sorted(expected(*r) for r in rows) == sorted(
        (str(r.record_id), r.record_type, str(r.refers_to), r.payload_bytes, r.payload_digest) for r in got)


def test_archives_round_trip_with_magic_in_headers(spark, scratch_dir):
    """The urls are made up to hold the text that begins a record."""
    urls = ["http://a.example/WARC/1.1", "WARC/1.", "http://a.example/WARC/1.0?to=WARC/1.1 WARC/1.1\r\n", "http://a.example/"]
    bodies = ["one", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "", "same"]
    rows = [(i, urls[i % 4], f"{bodies[i // 4 % 4]}{'' if i % 3 else i}") for i in range(64)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/archives", "2026-01-01T00:00:00Z")
    got = warc.read_archives(spark, f"{scratch_dir}/archives").collect()
    assert sorted((int(r.record_id), r.payload_bytes, r.payload_digest) for r in got) == [
        (i, len(html), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()) for i, _, html in rows]


@pytest.mark.parametrize("damage", [lambda data: data[:-30], lambda data: b"x" + data, lambda data: data + b"WARC/1.1\r\n"])
def test_damaged_archives_are_refused(spark, scratch_dir, damage):
    """The archive is damaged on purpose."""
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 40\r\n\r\n" + b"a" * 40 + b"\r\n\r\n"
    with open(f"{scratch_dir}/pages.warc", "wb") as f:
        f.write(damage(record * 3))
    with pytest.raises(Exception, match="pages.warc (has no whole record at byte|doesn't begin with a record)"):
        warc.read_archives(spark, f"{scratch_dir}/pages.warc").collect()


def test_chain_keeps_only_what_the_start_reaches():
    sizes = np.array([10, 5, 5, 20, 7])
    starts, parts = warc.chain_records(sizes, np.array([20, 5, 25, 20, 7]))
    assert starts.tolist() == [True, False, False, True, True] and parts[[0, 3, 4]].tolist() == [3, 1, 1]
