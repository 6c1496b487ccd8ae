"""Window counts and leaderboards, computed in batch."""
