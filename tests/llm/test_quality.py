from ledgersift.llm import jobs, jobs_sql
from ledgersift.llm.quality import assess, keep_good
from tests.compare import assert_rows, create_dataframe
from tests.llm.corpus import collect_by_doc_id, column, random_text


def _create_docs_with_source(spark, rows):
    return create_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, text string, source string",
    )


def test_job_matches_reference_sql(spark, medium_data, run_sql):
    assert_rows(
        jobs.quality_verdicts(spark, medium_data),
        run_sql(jobs_sql.QUALITY_VERDICTS_SQL),
    )


def test_quality_metrics_at_boundary_values(spark):
    five_gram = "a b c d e"
    filler = [" ".join(chr(0x100 + n) for n in range(count)) for count in (40, 39)]
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n\n \n ": (0, 0, 0, 0, 0, True),
        "é🙂\xa0<b>\x0b#$": (2, 8, 4, 0, 0, True),
        "x\nx\r\nx\n x\nx": (5, 5, 0, 2, 0, True),
        "z z z z z z": (6, 6, 0, 0, 6, True),
        "1 2 3 4 5 6 7 8 9": (9, 9, 0, 0, 0, True),
        f"{five_gram} A b c d e": (10, 10, 0, 0, 0, False),
        f"{five_gram} {filler[0]} {five_gram}": (50, 50, 0, 0, 10, False),
        f"{five_gram} {filler[1]} {five_gram}": (49, 49, 0, 0, 10, True),
    }
    result = assess(_create_docs_with_source(spark, [(text, "host") for text in cases]))
    assert_rows(
        result.select(result.columns[:7]),
        [(doc_id, *row) for doc_id, row in enumerate(cases.values())],
    )


def test_removes_per_host_boilerplate_and_drops_depleted_documents(spark):
    footer = random_text(0, 14)
    bodies = [random_text(seed, 30) for seed in range(1, 9)]
    rows = [
        (f"{bodies[0]}\n\n{footer} 2024", None),
        (f" {footer.upper()}  1999\n{bodies[1]}", None),
        (f"{random_text(20, 15)}\n{footer} 2025", None),
        (f"{random_text(21, 14)}\n{footer} 2025", None),
        *((f"{body}\n{footer} 2024", "three times") for body in bodies[2:5]),
        *[(f"{bodies[5]}\n{footer} 2024", "copies")] * 5,
    ]
    docs = _create_docs_with_source(spark, rows)
    verdicts = collect_by_doc_id(assess(docs))
    assert [verdicts[doc_id]["n_removed_words"] for doc_id in range(len(rows))] == [
        15
    ] * 4 + [0] * 8
    assert [
        doc_id for doc_id, row in verdicts.items() if not row["kept"] or row["depleted"]
    ] == [3]
    expected = [
        f"{bodies[0]}\n",
        bodies[1],
        random_text(20, 15),
        *(text for text, _ in rows[4:]),
    ]
    assert column(keep_good(docs), "text") == expected


def test_boilerplate_threshold_is_independent_of_host_size(spark):
    footer = random_text(0, 25)
    rare_line = random_text(1, 5)
    bodies = [
        random_text(10 + page, 30 if page else 20) + f"\n{rare_line}" * (4 <= page < 7)
        for page in range(1000)
    ]
    pages = [body + f"\n{footer}" * (page < 4) for page, body in enumerate(bodies)]
    docs = _create_docs_with_source(
        spark,
        [*((text, "small") for text in pages[:20]), *((text, "hot") for text in pages)],
    )
    verdicts = assess(docs)
    assert (
        column(verdicts, "n_removed_lines") == [1] * 4 + [0] * 16 + [1] * 4 + [0] * 996
    )
    assert column(verdicts.where("depleted"), "doc_id") == [0, 20]
    assert column(keep_good(docs), "text") == bodies[1:20] + bodies[1:]
