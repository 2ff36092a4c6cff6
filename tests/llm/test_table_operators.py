"""Vectors, mixing, quotations, fixity and the pipeline on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

import corpus_pipeline
from txnwatch.llm import mixing, vectors
from txnwatch.llm.components import connected_components
from txnwatch.llm.fixity import audit_replicas, write_hash_trees
from txnwatch.llm.mixing import raked_cells, sampled_documents, sampling_rates
from txnwatch.llm.queries import source_mix
from txnwatch.llm.quotations import quotation_links, reply_conversations


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(120, 16))
    x = np.concatenate([base, base[:60] + rng.normal(scale=0.15, size=(60, 16)), base[:1] + rng.normal(scale=0.2, size=(90, 16)),
                        base[:5] * 3, base[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].n_links for i in range(len(x))) >= 0.99 * near.sum()
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.minimum(label, np.where(near, label, len(x)).min(axis=1))
    assert np.mean([got[i].component_id == label[i] for i in range(len(x))]) > 0.99
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert vectors.vector_links(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_visited_cells_are_all_in_reach_nearest_first():
    rng = np.random.default_rng(3)
    x, books = rng.normal(size=(50, 8)), (rng.normal(size=(12, 4)), rng.normal(size=(9, 4)))
    who, cell = vectors.visited_cells(x, books, 0.9)
    first, second = vectors.margins(x[:, :4], books[0]), vectors.margins(x[:, 4:], books[1])
    joint = (first[:, :, None] ** 2 + second[:, None, :] ** 2).reshape(len(x), -1)
    assert set(zip(who.tolist(), cell.tolist(), strict=True)) == set(zip(*(a.tolist() for a in np.nonzero(joint <= 0.81)), strict=True))
    assert all((np.diff(joint[i, cell[who == i]]) >= 0).all() for i in range(len(x)))


def test_both_ends_of_a_link_count_it_when_one_finds_it(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 5)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    x = np.stack([base, base + rng.normal(scale=0.25, size=base.shape)], axis=1).reshape(-1, 16)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    # So low a recall leaves many cells unvisited from one end.
    got = vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.3).collect()
    links = np.array([r.n_links for r in sorted(got)])
    assert (links[::2] == links[1::2]).all() and links.sum() > 200


def test_vectors_of_a_large_table_visit_few_cells():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = vectors.fit_index(x, 10_000_000, 0.95, 0.999)
    who, _ = vectors.visited_cells(x, index.books, index.reach)
    assert len(who) < 20 * len(x)  # of some 2,000 cells
    assert vectors.SKETCH * 20 < 4 * x[0].nbytes  # and only sketches travel


def test_vector_links_of_rows_without_and_with_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [1.0, 0.0]), (None, None)]
    got = vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 0, 0, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (41, 10), (10, 41)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 42)}, **{i: 100 for i in range(100, 150)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_sampled_tokens_reach_the_target_shares(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "word " * int(rng.integers(1, 40)), str(rng.choice(["web", "books", "code"], p=[0.8, 0.15, 0.05])),
             [None, "en", "fr"][rng.choice(3, p=[0.1, 0.7, 0.2])], "x") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, sampled string")
    want = {"web": 0.5, "books": 0.3, "code": 0.2}
    got = sampling_rates(docs, {"source": want, "lang": 0.5, "topic": 1.0}, topic=F.lit("all")).toPandas()
    assert len(got) == len(rows) and got.probability.between(0, 1).all() and got.probability.max() > 0.999
    expected = (got.tokens * got.probability).groupby(got.source).sum()
    assert all(abs(expected[k] / expected.sum() - v) < 0.001 for k, v in want.items())
    kept = got[got.sampled].groupby("source").tokens.sum()
    assert all(abs(kept[k] / kept.sum() - v) < 0.05 for k, v in want.items())


def test_raked_weights_match_plain_proportional_fitting(spark):
    rng = np.random.default_rng(5)
    tokens = rng.integers(0, 900, (5, 4, 3)) * (rng.random((5, 4, 3)) < 0.8)
    rows = [(f"s{i}", f"l{j}", f"t{k}", int(tokens[i, j, k])) for i, j, k in np.ndindex(5, 4, 3) if tokens[i, j, k]]
    wanted = {"source": {f"s{i}": float(i + 1) for i in range(5)}, "lang": 0.5, "topic": 1.0}
    got = raked_cells(spark.createDataFrame(rows, "source string, lang string, topic string, tokens long"), wanted).collect()
    w, goals = tokens / tokens.sum(), []
    others = [(1, 2), (0, 2), (0, 1)]
    for axes, shape, target in zip(others, [(5, 1, 1), (1, 4, 1), (1, 1, 3)], wanted.values(), strict=True):
        share = w.sum(axis=axes)
        goal = np.arange(1.0, 6) if isinstance(target, dict) else share if target == 1 else (tokens / tokens.sum()).sum(axis=axes) ** target
        goals.append((goal / goal.sum()).reshape(shape))
        w = w * (goals[-1] / share.reshape(shape))
    for _ in range(500):
        for axes, goal in zip(others, goals, strict=True):
            w = w * goal / w.sum(axis=axes, keepdims=True)
    assert all(abs(r.weight - w[int(r.source[1]), int(r.lang[1]), int(r.topic[1])]) < 1e-4 for r in got)
    assert abs(sum(r.weight for r in got) - 1) < 1e-9


def test_raking_plans_few_windows_at_a_time(spark, monkeypatch, capsys):
    cells = spark.createDataFrame([("a", "x", 5), ("a", "y", 1), ("b", "x", 2), ("b", "y", 9)], "source string, lang string, tokens long")
    windows, checkpoint = [], type(cells).checkpoint

    def counted(self):
        capsys.readouterr()
        self.explain()
        windows.append(capsys.readouterr().out.count(" Window ["))
        return checkpoint(self)

    monkeypatch.setattr(type(cells), "checkpoint", counted)
    raked_cells(cells, {"source": 0.5, "lang": 0.5})
    assert 0 < max(windows) <= 2


def test_source_mix_stores_no_texts(spark, monkeypatch, scratch):
    docs = spark.createDataFrame([(1, "a few words", "en", "web"), (2, None, None, "books")], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(mixing, "new_run_dir", lambda spark, job: f"{scratch}/{job}")
    got = source_mix(spark, scratch)
    assert got.columns == ["doc_id", "source", "lang", "topic", "tokens", "probability", "sampled"]
    assert {(r.doc_id, r.source, r.lang, r.tokens) for r in got.collect()} == {(1, "web", "en", 3), (2, "books", None, 0)}
    stored = spark.read.parquet(f"{scratch}/mixing/counted")
    assert "a few words" not in {value for row in stored.collect() for value in row if isinstance(value, str)}


def test_sampled_documents_keep_their_own_columns(spark):
    # Made-up columns with the names that the operator uses itself.
    rows = [(i, "a few words here", "web", "en", i, "mine", 0.5, "x", "y") for i in range(50)] + [(99, "word " * 60_000, "web", "en", 1, "mine", 0.5, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens long, topic string, probability double, id string, words string")
    got = sampled_documents(docs)
    assert got.columns == docs.columns and got.count() > 0 and got.exceptAll(docs).count() == 0
    assert sampling_rates(docs).where("doc_id = 99").first().tokens == 60_000
    spaced = spark.createDataFrame([(1, "漢字 かな, ok", None, None), (2, "don't stop—now", None, None)], "doc_id long, text string, source string, lang string")
    assert {r.doc_id: r.tokens for r in sampling_rates(spaced).collect()} == {1: 5, 2: 4}


def test_a_stray_source_does_not_thin_out_the_others(spark):
    rows = [(i, "word " * 20, "web" if i % 4 else "books", "en") for i in range(2000)]
    schema = "doc_id long, text string, source string, lang string"
    before, after = (sampling_rates(spark.createDataFrame(r, schema), topic=F.lit("all")).toPandas()
                     for r in (rows, [*rows, (5000, "one page", "stray", "xx")]))
    assert after[after.source == "stray"].probability.item() == 1
    assert after.probability.sum() > 0.95 * before.probability.sum()


def test_topics_follow_the_whole_text_and_not_its_heading(spark):
    # Made-up texts on two subjects; all have the same heading.
    subjects = ["ship sail harbour mast anchor deck crew tide".split(), "flour oven yeast dough bake crust loaf salt".split()]
    rng = np.random.default_rng(3)
    rows = [(i, "Introduction\n" + " ".join(rng.choice(subjects[i % 2], 30)) + " and the") for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None), (101, "")], "doc_id long, text string")
    got = {r.doc_id: r.topic for r in sampling_rates(docs, {"topic": 1.0}, topics=2).collect()}
    assert got[100] == got[101] == "topic-none"
    assert len({got[i] for i in range(0, 80, 2)}) == len({got[i] for i in range(1, 80, 2)}) == 1 and got[0] != got[1]


def test_topics_are_fitted_on_all_texts(spark, monkeypatch):
    rows = spark.range(45_000).selectExpr("id", "1L as tokens", "array(concat('word', id % 5)) as words")
    counted = HashingTF(numFeatures=64, inputCol="words", outputCol="counts").transform(rows).drop("words")
    fitted, fit = [], mixing.KMeans.fit
    monkeypatch.setattr(mixing.KMeans, "fit", lambda self, texts: fitted.append(texts.count()) or fit(self, texts))
    assert mixing.topic_of(counted, topics=3).select("topic").distinct().count() == 3
    assert fitted == [45_000]


def test_topics_keep_their_vectors_on_disk_and_only_while_they_are_fitted(spark, monkeypatch):
    rows = spark.range(100).selectExpr("id", "1L as tokens", "array(concat('word', id % 5)) as words")
    counted = HashingTF(numFeatures=64, inputCol="words", outputCol="counts").transform(rows).drop("words")
    seen, fit = [], mixing.KMeans.fit
    monkeypatch.setattr(mixing.KMeans, "fit", lambda self, texts: seen.append((texts, texts.storageLevel)) or fit(self, texts))
    mixing.topic_of(counted, topics=3)
    (texts, level), = seen
    assert level.useDisk and not level.useMemory
    assert not texts.storageLevel.useDisk


def test_mixing_odd_and_empty_tables(spark):
    schema = "doc_id long, text string, source string, lang string"
    odd = spark.createDataFrame([(1, None, None, None), (1, "", "a", "en"), (None, "x y", None, "en"), (3, "x", "a", "en"), (3, "x", "a", "en")], schema)
    assert sampling_rates(odd).where("probability between 0 and 1 and sampled is not null").count() == 5
    assert sampling_rates(spark.createDataFrame([], schema)).collect() == []


def test_conversations_from_nested_quotes(spark):
    rows = [
        (1, 10, "Shall we meet?\nOn Monday."), (2, 20, "Yes!\n> shall WE meet"), (3, 30, "Fine.\n> Yes\n> > Shall we meet?"),
        (4, 25, "No.\n>On Monday.\n>Shall we meet?"), (5, 40, "Another matter"), (6, 50, "> unknown passage\nWhat?"),
        (7, 60, None), (8, 70, ""), (9, 5, "> Shall we meet?\nQuoted before it was written"), (None, None, "> Yes!"), (5, 40, "Another matter"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, sent_at long, text string").withColumn("depth", F.lit(9))
    got = [tuple(r) for r in reply_conversations(messages).select("conversation_id", "depth", "message_id", "parent_id", "text").collect()]
    assert [r for r in got if r[0] == 1] == [
        (1, 0, 1, None, "Shall we meet?\nOn Monday."), (1, 1, 2, 1, "Yes!"), (1, 1, 4, 1, "No."), (1, 2, 3, 2, "Fine.")]
    assert len(got) == len(rows)
    assert {r[2]: r[4] for r in got if r[0] != 1} == {5: "Another matter", 6: "What?", 7: "", 8: "", 9: "Quoted before it was written", None: ""}
    links = {(r.message_id, r.level, r.original_id): r.passages for r in quotation_links(messages).collect()}
    assert links == {(2, 1, 1): 1, (3, 1, 2): 1, (3, 2, 1): 1, (4, 1, 1): 2}


def test_common_lines_do_not_tie_answers_to_strangers(spark):
    # Made-up mail: many messages say "ok" or "and"; every answer quotes one of them.
    rows = [
        (1, 10, "ok"), (2, 20, "Lunch at noon?"), (3, 30, "ok\n> Lunch at noon?"), (4, 30, "ok\n> Tea?"), (5, 40, "See you\n> ok\n>> Lunch at noon?"),
        (6, 50, "and\nthe red boat\nok"), (7, 60, "and"), (8, 61, "ok"), (9, 70, "Sold\n> and\n> the red boat"), (10, 80, "Good\n> ok"),
        (11, 90, "Wrapped\n> the\n> red boat sank"), (12, 85, "The red boat sank"),
    ]
    got = {r.message_id: r.parent_id for r in reply_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 2, 4: None, 5: 3, 6: None, 7: None, 8: None, 9: 6, 10: 8, 11: 12, 12: None}


def test_a_long_chain_of_answers_is_one_conversation(spark):
    rows = [(i, i, f"answer {i}\n> answer {i - 1}") for i in range(1, 70)]
    got = reply_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id) for r in got] == [(1, i, i + 1) for i in range(69)]


def test_fixity_audit_finds_every_damaged_record(spark, scratch):
    rows = [(f, i * 70_000, f"{f}-{i}".encode()) for f in ("a.warc", "b.warc", "c.warc") for i in range(400)]
    rows += [("a.warc", 0, b"repeated offset"), (None, 5, b"no file"), ("b.warc", None, b"no offset"), ("d.warc", 0, None)]
    damaged = [r for r in rows if r[:2] != ("b.warc", 7_000_000)]
    damaged = [(f, o, b"rotten" if (f, o) == ("a.warc", 21_000_000) else r) for f, o, r in damaged] + [("c.warc", 28_000_000, b"extra")]
    schema = "file string, offset long, record binary"
    write_hash_trees(spark.createDataFrame(rows, schema), f"{scratch}/a")
    write_hash_trees(spark.createDataFrame(damaged, schema), f"{scratch}/b")
    got = {(r.file, r.offset, r.fault) for r in audit_replicas(spark, f"{scratch}/a", f"{scratch}/b").collect()}
    assert got == {("a.warc", 21_000_000, "changed"), ("b.warc", 7_000_000, "missing_b"), ("c.warc", 28_000_000, "missing_a")}
    assert audit_replicas(spark, f"{scratch}/a", f"{scratch}/a").count() == 0


def test_pipeline_keeps_what_each_stage_should(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, folder).count() == before
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "a", 0), (3, "same words here", "en", "a", 1),
                                 (4, "same words here", None, None, 1)], docs.schema)
    words = "a repeated row of more than five words"
    odd = odd.union(spark.createDataFrame([(5, words, "en", "a", 1)] * 2 + [(None, words, "en", "a", 1)] * 2, docs.schema))
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near-duplicates"](spark, odd, folder).select("doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, words), (1, ""), (2, ""), (3, "same words here"), (5, words)]
    assert stages["language"](spark, odd.withColumn("lang", F.lit(None).cast("string")), folder).count() == odd.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, folder).count() <= odd.count()
        assert stage(spark, odd.limit(0), folder).count() == 0
