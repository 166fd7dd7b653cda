import pytest

from bazaar.plans import activity as A
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (A.chat_message_ingest, A.CHAT_MESSAGE_INGEST_SQL),
    (A.chat_threads, A.CHAT_THREADS_SQL),
    (A.conversation_inbox, A.CONVERSATION_INBOX_SQL),
    (A.expire_messages, A.EXPIRE_MESSAGES_SQL),
    (A.chat_history, A.CHAT_HISTORY_SQL),
    (A.new_friend_requests, A.NEW_FRIEND_REQUESTS_SQL),
    (A.friendship_status, A.FRIENDSHIP_STATUS_SQL),
    (A.friend_list, A.FRIEND_LIST_SQL),
    (A.pending_friend_requests, A.PENDING_FRIEND_REQUESTS_SQL),
    (A.order_system_messages, A.ORDER_SYSTEM_MESSAGES_SQL),
    (A.latest_push_tokens, A.LATEST_PUSH_TOKENS_SQL),
    (A.saved_venue_list, A.SAVED_VENUE_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_activity_matches_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql, min_rows=0)
