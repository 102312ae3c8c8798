"""Column expressions: URL derivation, JSON reading and editing, SQL text, ids."""
