"""Tests for the corpus operators. All texts, chats, personal data and credentials are synthetic."""
