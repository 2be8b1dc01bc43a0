SELECT * FROM ${fifo_allocations}
