"""upvote."""
