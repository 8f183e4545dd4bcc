"""Feature and identity jobs against brute-force DuckDB SQL, plus checks of the fuzzy matcher."""

import pytest

from riskloom.plans import features as fp
from tests.oracle import assert_same

CASES = [
    (fp.rolling_amounts_job, fp.ROLLING_AMOUNTS_SQL),
    (fp.velocity_features_job, fp.VELOCITY_FEATURES_SQL),
    (fp.device_reuse_feature_job, fp.DEVICE_REUSE_FEATURE_SQL),
    (fp.merchant_target_encoding_job, fp.MERCHANT_TARGET_ENCODING_SQL),
    (fp.login_features_job, fp.LOGIN_FEATURES_SQL),
    (fp.activity_entropy_job, fp.ACTIVITY_ENTROPY_SQL),
    (fp.location_anomaly_job, fp.LOCATION_ANOMALY_SQL),
    (fp.account_sequences_job, fp.ACCOUNT_SEQUENCES_SQL),
    (fp.kyc_as_of_transaction_job, fp.KYC_AS_OF_TRANSACTION_SQL),
    (fp.enrich_with_current_kyc_job, fp.ENRICH_WITH_CURRENT_KYC_SQL),
    (fp.mature_labels_job, fp.MATURE_LABELS_SQL),
    (fp.screen_blocklist_job, fp.SCREEN_BLOCKLIST_SQL),
    (fp.cold_start_limits_job, fp.COLD_START_LIMITS_SQL),
    (fp.synthetic_identity_signals_job, fp.SYNTHETIC_IDENTITY_SIGNALS_SQL),
    (fp.mule_accounts_job, fp.MULE_ACCOUNTS_SQL),
    (fp.coordinated_logins_job, fp.COORDINATED_LOGINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_pairs_match_brute_force(spark):
    from riskloom.operators.identity import fuzzy_identity_pairs
    # Made-up identities for the test: near-duplicate names at shared addresses, accents and spacing.
    rows = [("c1", "Anna", "Smith", "1 Oak St", "111"), ("c2", "Ana", "Smith", "1  oak st", "111"),
            ("c3", "Annna", "Smyth", "1 Oak St", "111"), ("c4", "Bob", "Stone", "1 Oak St", "111"),
            ("c5", "José", "Núñez", "9 Elm", "222"), ("c6", "Jose", "Nunez", "9 Elm", "222"),
            ("c7", "Anna", "Smith", "1 Oak St", "999"), ("c2", "Anne", "Smith", "1 Oak St", "111")]
    df = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, address string, zip_code string")
    got = {(r["customer_a"], r["customer_b"]): r["distance"] for r in fuzzy_identity_pairs(df).collect()}
    norm = [(c, " ".join(f"{f} {l}".lower().split()), " ".join(a.lower().split()), z) for c, f, l, a, z in rows]
    want = {}
    for c1, n1, a1, z1 in norm:
        for c2, n2, a2, z2 in norm:
            if c1 < c2 and a1 == a2 and z1 == z2:
                d = _lev(n1, n2)
                if d <= 2:
                    want[(c1, c2)] = min(d, want.get((c1, c2), 99))
    assert got == want


def test_fuzzy_pairs_are_the_same_at_crowded_addresses(spark):
    from riskloom.operators.identity import fuzzy_identity_pairs
    # Made-up identities for the test: 40 similar names at one address, three at another.
    rows = [(f"c{i:02d}", "Ann" + "abcde"[i % 5] * (i % 3), "Lee" + "xyz"[i % 3] * (i % 4), "1 Oak St" if i < 40 else "9 Elm", "111")
            for i in range(43)]
    df = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, address string, zip_code string")
    compared, by_variant = [sorted(fuzzy_identity_pairs(df, crowded=n).collect()) for n in (64, 2)]
    assert compared and compared == by_variant


def test_fuzzy_pairs_are_not_broadcast(spark):
    from riskloom.operators.identity import fuzzy_identity_pairs
    # Made-up identities for the test.
    df = spark.createDataFrame([("c1", "Anna", "Lee", "1 Oak St", "111"), ("c2", "Ana", "Lee", "1 Oak St", "111")],
                               "customer_id string, first_name string, last_name string, address string, zip_code string")
    pairs = fuzzy_identity_pairs(df.limit(2))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_resolve_entities_groups_are_closed(spark, sf_dir):
    rows = fp.resolve_entities_job(spark, sf_dir).collect()
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r["entity_id"], []).append(r["customer_id"])
    for ent, members in by_entity.items():
        assert ent == min(members)
    for r in rows:
        assert r["entity_size"] == len(by_entity[r["entity_id"]])


def test_rule_score_decisions(spark, sf_dir):
    rows = fp.rule_score_job(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r["rules"] == sorted(r["rules"]) and r["rule_count"] == len(r["rules"])
        assert r["decision"] == ("review" if r["rules"] else "approve")


def test_blocklist_screen_stores_the_clean_transactions(spark, tmp_path):
    bronze = spark.createDataFrame([("t1", "a"), ("t2", "a"), ("t3", None)], "transaction_id string, account_id string")
    hits = bronze.where("transaction_id = 't2'")
    assert [r[0] for r in fp.split_flagged(bronze, hits, str(tmp_path)).collect()] == ["t2"]
    assert sorted(r[0] for r in spark.read.parquet(f"{tmp_path}/clean").collect()) == ["t1", "t3"]
