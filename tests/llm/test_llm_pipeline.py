"""The corpus pipeline on small tables: every stage keeps the columns, copies go, clean documents stay."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_root).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs
        if name != "sequence packing":
            assert docs.columns == columns
    counts = [d.count() for d in seen.values()]
    assert counts[1] <= counts[0] and counts[2] == counts[1]
    packed = {r.doc_id for r in seen["sequence packing"].select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in seen["source mixing"].select("doc_id").distinct().collect()}


def test_texts_in_unlearned_scripts_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    # Made up for this test.
    others = ["Утром в гавани было тихо, и лодки вернулись домой до дождя", "Το λιμάνι ήταν ήσυχο και οι βάρκες γύρισαν πριν από τη βροχή",
              "港口很安静，船在下雨之前都回家了。", "항구는 조용했고 배들은 비가 오기 전에 돌아왔다"]
    strange = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(others)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.union(strange), data_root).select("doc_id").collect()}
    letters = {r.doc_id for r in docs.where(r"text rlike '\\p{L}'").select("doc_id").collect()}
    assert min(kept) >= 0 and len(kept) > 0.98 * len(letters)


def test_stages_survive_odd_rows_and_clashing_columns(spark, data_root):
    # Texts and credentials are made up for this test.
    prose = "The harbour was quiet and the boats came home before the rain began to fall on the town"
    secret = "write down password: hunter2hunter2 before the meeting starts and then forget about it"
    names = ["size", "taken", "spans", "clean", "of", "copy", "part", "label", "kept", "document", "lang_pred", "has_letter",
             "text_hash", "score", "tokens"]
    rows = [(1, prose, "web", "en"), (1, prose, "web", "en"), (None, secret, None, "en"), (None, prose + " again", "web", None),
            (2, None, "web", "en"), (3, "", None, None), (4, prose.replace(" ", "  ") * 400, "book", "en")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), *names) for r in rows],
                                 "doc_id long, text string, source string, lang string, n_chars long, "
                                 + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_root)
        assert found.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in found.collect()} == {tuple(names)}, name
        assert stage(spark, docs.limit(0), data_root).count() == 0
    redacted = {(r.doc_id, r.text) for r in corpus_pipeline.redact_secrets(spark, docs, data_root).collect()}
    assert redacted == {(i, t if t != secret else "write down [secret] before the meeting starts and then forget about it")
                        for i, t, _, _ in rows}
    packed = corpus_pipeline.pack_sequences(spark, docs, data_root).collect()
    assert len(packed) > len(rows)
    # Pieces in order give the texts back, also of documents that share an id or are there twice.
    pieces = {}
    for r in sorted(packed, key=lambda r: r.piece_start):
        pieces.setdefault((r.doc_id, r.piece_start), []).append(bytes(r.piece))
    for doc, text, _, _ in rows:
        size = len((text or "").encode()) + 1
        cut = [(text or "").encode()[at:at + 8192] for at in range(0, size, 8192)]
        assert all(part in pieces[doc, at * 8192] for at, part in enumerate(cut))
    assert sum(len(p) for found in pieces.values() for p in found) == sum(len((r[1] or "").encode()) for r in rows)
