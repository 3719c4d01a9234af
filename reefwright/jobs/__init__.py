"""Jobs with side effects: publishing messages and persisting snapshots and plans."""
