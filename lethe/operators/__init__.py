"""DataFrame-in, DataFrame-out building blocks: key sets, deletes, updates, codes and audits."""
