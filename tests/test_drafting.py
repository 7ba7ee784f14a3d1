"""All model responses in these tests are synthetic."""

import os

import pytest
from churnlens.queries import knowledge, streams
from churnlens.queries.alerts import (
    ENRICHED_ALERTS_SQL,
    UNPROCESSED_ALERTS_SQL,
    WORK_QUEUES_SQL,
)
from churnlens.queries.delivery import QUARANTINED_MESSAGES_SQL
from churnlens.tables import (
    ALERTS,
    CUSTOMERS,
    EVENT_MESSAGES,
    INTERVENTIONS,
    KNOWLEDGE_BASE,
    QUARANTINED_MESSAGES,
)
from tests.helpers import (
    to_multiset,
    index_by,
    run_sql,
)

ANSWER_COLUMNS = (
    "action",
    "approved_by",
    "intervention_status",
    "alert_status",
    "confidence",
)


def assert_in_order(text, *parts):
    position = 0
    for part in map(str, parts):
        position = text.index(part, position) + len(part)


def assert_answers(result_df, expected_rows):
    columns = [name for name in result_df.columns if name != "ai_reasoning"]
    assert to_multiset(result_df, *columns) == to_multiset(expected_rows, *columns)


def build_expected_context(odd, doc_ids):
    documents = index_by("id", odd["knowledge_base"])
    blocks = [
        f"[Playbook: {documents[doc_id]['category']}]\n{documents[doc_id]['content']}"
        for doc_id in doc_ids
    ]
    return "\n\n".join(blocks) or "No documents found."


@pytest.fixture(scope="module")
def searched(odd, odd_dir):
    """Return search requests by ID, inner-joined to their alert and customer, with ranked hits."""
    alerts = index_by("id", odd["alerts"])
    customers = index_by("id", odd["customers"])
    hits = run_sql(
        odd_dir, f"FROM ({knowledge.NEAREST_DOCUMENTS_SQL}) ORDER BY hit_rank"
    ).to_pylist()
    return {
        search["search_id"]: {
            **alert,
            **customer,
            **search,
            "hits": [hit for hit in hits if hit["search_id"] == search["search_id"]],
        }
        for search in odd["search_requests"]
        if (alert := alerts.get(search["alert_id"]))
        and (customer := customers.get(alert["customer_id"]))
    }


def test_audit_note_includes_alert_context_and_top_hits(spark, odd_dir, searched):
    audit_notes = index_by("search_id", knowledge.retrieval_audit_trail(spark, odd_dir))
    assert audit_notes.keys() == searched.keys() and {
        row["docs_found"] for row in audit_notes.values()
    } == {0, 5}
    for search_id, row in audit_notes.items():
        search, top_hits = searched[search_id], searched[search_id]["hits"][:3]
        assert row["top_categories"] == ",".join(hit["category"] for hit in top_hits)
        assert row["query_preview"] == (search["query_text"] or "")[:100] + "..."
        context_fields = (
            search[name]
            for name in ("name", "plan", "mrr", "alert_type", "severity", "risk_score")
        )
        hit_fields = (
            part
            for hit in top_hits
            for part in (hit["category"], f"{hit['similarity']:.2f}")
        )
        assert_in_order(
            row["audit_text"],
            *context_fields,
            row["query_preview"],
            len(search["hits"]),
            *hit_fields,
        )


def test_recommendation_prompts_include_alert_context_and_full_documents(
    spark, odd, odd_dir, searched
):
    prompts = index_by("search_id", knowledge.recommendation_prompts(spark, odd_dir))
    assert prompts.keys() == searched.keys()
    for search_id, row in prompts.items():
        search = searched[search_id]
        assert row["docs_used"] == len(search["hits"])
        assert row["knowledge_context"] == build_expected_context(
            odd, [hit["doc_id"] for hit in search["hits"]]
        )
        account_fields = (search["name"], search["plan"], f"{search['mrr']:.2f}")
        alert_fields = (
            search["alert_type"].replace("_", " ").title(),
            search["severity"].upper(),
            search["risk_score"],
        )
        response_sections = (
            "Summary",
            "Action",
            "Customer message",
            "Offer",
            "Follow-up",
            "Confidence",
        )
        assert_in_order(
            row["prompt"],
            *account_fields,
            *alert_fields,
            row["knowledge_context"],
            *response_sections,
        )
