"""Lines that repeat across sites, by their length, and within one site."""

from fleetledger.llm.line_dedup import remove_boilerplate_lines


def test_menu_lines_passages_and_lines_of_one_site(spark):
    passage, sentence = (" ".join(f"word{i}" for i in range(n)) for n in (51, 12))
    rows = [(i, f"own {i}\nHome", f"s{i}") for i in range(5)]
    rows += [(10 + i, f"own {10 + i}\n\n{passage}\n{sentence}", f"s{i}") for i in range(2)]
    rows += [(100 + i, f"own {100 + i}\nonly here", "hot") for i in range(6)]
    rows += [(200 + i, f"own {200 + i}\n" + "often in one text\n" * 9, "hot") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in remove_boilerplate_lines(docs, min_documents=6).collect()}
    wanted = {i: text for i, text, _ in rows}
    wanted |= {i: f"own {i}" for i in [1, 2, 3, 4, *range(101, 106)]} | {11: f"own 11\n\n{sentence}"}
    assert found == wanted
