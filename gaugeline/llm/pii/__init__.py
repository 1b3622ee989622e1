"""Finding and redacting personal data, with DataFrame functions alone."""
