"""Reading an exported chat tree. The chats below are invented for the test."""

import json
import os
import tempfile

from bazaar.sources.chat_tree import chat_tree_messages, chat_tree_threads, read_chat_tree


def test_tree_flattens_to_messages_and_threads(spark):
    chats = [
        {"chat_id": "social_1_2",
         "messages": {"-Nk1": {"sender_id": "1", "text": "hi", "timestamp": 1700000000000, "expires_at": 1700043200000},
                      "-Nk2": {"sender_id": "2", "type": "image", "timestamp": 1700000001000, "is_saved": True}},
         "metadata": {"last_message": "Shared a image", "last_sender": "2", "updated_at": 1700000001000,
                      "participants": {"2": True, "1": True, "9": False}}},
        {"chat_id": "system_1_5", "messages": {}, "metadata": {"is_system_chat": True, "participants": {"5": True, "1": True}}},
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="bazaar-tree-"), "chats.jsonl")
    with open(path, "w") as f:
        for c in chats:
            f.write(json.dumps(c) + "\n")
    tree = read_chat_tree(spark, path)
    msgs = {r.message_id: r for r in chat_tree_messages(tree).collect()}
    assert set(msgs) == {"-Nk1", "-Nk2"}
    assert msgs["-Nk1"].type == "text" and not msgs["-Nk1"].is_saved
    assert msgs["-Nk2"].is_saved and msgs["-Nk2"].text is None
    assert msgs["-Nk1"].expires_at.timestamp() - msgs["-Nk1"].sent_at.timestamp() == 12 * 3600
    threads = {r.chat_id: r for r in chat_tree_threads(tree).collect()}
    assert threads["social_1_2"].participants == ["1", "2"]
    assert threads["system_1_5"].is_system_chat
