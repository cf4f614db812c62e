@model_inputs,
@pooled,
@classified
