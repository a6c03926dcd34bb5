"""Reports on moderation results: hate by author, video and time, and detection quality."""
