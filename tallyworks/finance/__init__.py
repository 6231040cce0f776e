"""Order-to-cash reporting: revenue, margin, cash flow and receivables."""
