"""Schema-agnostic DataFrame operators. Key, label and feature columns are passed as arguments."""
