from shelfline.operators.brands import resolve_aliases


def test_spellings_fold_to_one_canonical_brand(spark):
    # Invented brand spellings.
    rows = [("Maison Verel",), ("maison  verel ",), ("MAISON VEREL",), ("Maison Vérel",),
            ("Anve & Co.",), ("Anve",), ("anve",), ("Birch",), ("   ",), (None,)]
    out = {r["raw_brand"]: r for r in resolve_aliases(spark.createDataFrame(rows, "brand string")).collect()}
    assert None not in out
    assert {out[b]["canonical_brand"] for b in ("Maison Verel", "maison  verel ", "MAISON VEREL",
                                                "Maison Vérel")} == {"maison verel"}
    assert {out[b]["canonical_brand"] for b in ("Anve & Co.", "Anve", "anve")} == {"anve"}
    assert out["Birch"]["canonical_brand"] == "birch" and out["Birch"]["variant_count"] == 1
    assert out["   "]["canonical_brand"] == ""
