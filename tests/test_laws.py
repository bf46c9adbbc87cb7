"""Invariants of the load and laws of the name rules."""

import datetime as dt
from hypothesis import strategies as st
from balanza.plans import jobs

WORDS = st.sampled_from(["BANCO", "BP", "Del", "Páramo", "ñandú", "S.A.", "Río", "Cañar", "AMIGO", "2", "EN", "LIQUIDACION"])
SPACES = st.sampled_from([" ", "  ", "\t", " ", "   "])


def test_scd2_intervals_do_not_overlap(spark, odd):
    by_bank = {}
    for r in jobs.bank_versions(spark, odd).collect():
        by_bank.setdefault(r["cod_entidad"], []).append(r)
    assert by_bank
    for versions in by_bank.values():
        versions.sort(key=lambda r: r["version"])
        assert [r["es_vigente"] for r in versions] == [False] * (len(versions) - 1) + [True]
        assert versions[-1]["fecha_fin_vig"] == dt.date(9999, 12, 31)
        live = [r for r in versions if r["fecha_fin_vig"] >= r["fecha_inicio_vig"]]
        for a, b in zip(live, live[1:]):
            assert a["fecha_fin_vig"] < b["fecha_inicio_vig"]
