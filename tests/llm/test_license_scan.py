from mediaflow.llm.license_scan import MENTIONS, scan_licenses


def test_mentions_and_notices(spark, docs):
    notice = ("Permission is hereby granted, free of charge, to ANY person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction")
    rows = [(1, "x GNU General Public License, MIT-License; apache license apache  license"), (2, notice), (3, None), (4, ""),
            (5, "general public license and a licence by cc"), (6, "cc by " * 4), (None, "cc\nby"), (7, notice.replace("free of charge", "for money")),
            (8, "y " * 30_000 + "MIT license")]
    found = {r.id: r for r in scan_licenses(docs(rows)).collect()}
    places = {i: [(x.label, x.start) for x in r.found if x.mention] for i, r in found.items()}
    assert places == {1: [("gpl", 1), ("mit", 5), ("apache", 7), ("apache", 9)], 2: [], 3: [], 4: [], 5: [],
                      6: [("cc-by", k) for k in (0, 2, 4, 6)], None: [("cc-by", 0)], 7: [], 8: [("mit", 30_000)]}
    assert [(x.label, x.start, x.share) for x in found[2].found] == [("mit", 0, 1.0)]
    assert found[7].found == [] and found[3].n_words == 0 and found[1].n_words == 11
    assert scan_licenses(docs([])).collect() == []


def test_every_mention_is_found_by_its_rarest_word(spark, docs):
    for phrase, label in MENTIONS.items():
        common = [(i, phrase.split()[0]) for i in range(5)] + [(9, f"a {phrase} b {phrase}")]
        found = {r.id: r.found for r in scan_licenses(docs(common)).collect()}
        assert [x.label for x in found[9]] == [label, label]
