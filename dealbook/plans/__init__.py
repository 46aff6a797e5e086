"""Jobs composed from the operators: refresh, exports, view catalog."""
