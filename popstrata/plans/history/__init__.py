"""Change history across successive dataset loads and revisions to the estimates."""
