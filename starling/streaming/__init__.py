"""Message classification, the topic, and the streaming star."""
