"""Multi-step workflows that read, write and verify persisted tables."""
