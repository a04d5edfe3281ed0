SELECT _id, commune FROM harmonized_documents
