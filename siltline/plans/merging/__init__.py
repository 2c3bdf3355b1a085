"""Plans for merging changes into a table, covering keys, ordering, merge policies and deletes."""
